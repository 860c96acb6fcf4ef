"""ledgerlake: finance operations analytics on Spark.

Loads accounting extracts, keeps insert-only monthly histories and builds the
accounts-payable work-queue reports, the fixed-asset audit, the depreciation
reports and the capital-project report as DataFrame plans.

Layout:

* ``functions``  - Column expressions: parsing helpers and business rules.
* ``operators``  - reusable DataFrame operators (joins, aggregates, windows,
  reshaping, insert-only merges).
* ``sources``    - file readers and the table warehouse (replace, append, merge).
* ``plans``      - report and load plans built from the operators.
* ``streaming``  - Structured Streaming versions of the incremental loads.
* ``jobs``       - runnable jobs: ``job(spark, folder)`` reads the extracts of a
  landing folder and returns the job's result DataFrame.
"""

from ledgerlake.config import AssetRules, PayablesRules, ProjectRules

__all__ = ["AssetRules", "PayablesRules", "ProjectRules"]
