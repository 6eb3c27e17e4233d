"""tablelearn: learning jobs over raw text-line tables, written as Spark DataFrame plans.

Subpackages:

* ``sources``    -- line tables with declared schemas and raw text files.
* ``functions``  -- column-expression helpers (strict number parsing, keyed hashing, formatting).
* ``operators``  -- composable DataFrame operators: parsing with quarantine, keyed splits,
  metrics, model fitting and scoring, pattern mining, report formatting.
* ``plans``      -- whole jobs that read a folder of tables, write their outputs and return
  their result tables.
* ``streaming``  -- Structured Streaming versions of the ingest, summary and scoring jobs.
"""

__version__ = "0.1.0"
