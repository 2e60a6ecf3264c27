"""Job-postings analytics on Spark.

The library profiles and cleans job-board exports, ranks employers, titles,
locations and skills, parses required experience, builds chart-ready series,
fits regression and k-means models, and keeps the same results up to date over
a crawl feed with Structured Streaming.

Everything is a function from DataFrame to DataFrame (``operators``,
``functions``), a reader (``sources``), a composed job over a folder of tables
(``plans``) or a streaming job (``streaming``).  The caller owns the session.
"""

from jobsight.schema import POSTING_FIELDS

__all__ = ["POSTING_FIELDS"]
