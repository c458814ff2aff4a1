"""cohortscan: screen large tables of dated, coded patient records against audit rules.

The package expresses every step as a Spark DataFrame transformation so that Catalyst plans
the scans, joins and aggregations:

- ``sources``    reading the input tables, code-set files, report-extract archives and databases
- ``functions``  Column expressions: reporting periods, text folding, record predicates
- ``operators``  building blocks: code-set matching, bursts, first occurrences, thresholds,
                 per-practice counting and data-quality profiles
- ``plans``      the three audit rules as reports, the rule suite, back-fills and report writers
- ``streaming``  the same rules kept current while records arrive as a stream
"""

from cohortscan.model import Period, Tables

__all__ = ["Period", "Tables"]
