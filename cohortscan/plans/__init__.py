"""The audit rules as reports, the rule suite, back-fills and the report writers."""
