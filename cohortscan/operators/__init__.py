"""Building blocks of the audit rules, each a DataFrame -> DataFrame transformation."""
