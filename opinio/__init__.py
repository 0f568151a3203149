"""opinio: sentiment analytics for forum and social-feed posts on Spark.

The package is organised by the kind of work each module does:

* ``sources``   - reading the raw tables, catalogs, HTML pages and tweets;
* ``functions`` - column expressions (text cleaning, tokens, n-grams, dates);
* ``operators`` - DataFrame operators (ingest, features, scoring, reports,
  integrity checks);
* ``plans``     - whole jobs that chain operators and write their outputs;
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from opinio.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
