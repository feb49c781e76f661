"""docsift: document collections, postings and ranked search as Spark jobs.

Collections of schema-checked documents are ingested from mutation requests
(all-or-nothing per request), tokenized into postings tables and queried with
field predicates and BM25 ranking, one query at a time or a whole table of
queries at once. District-name search and log search are built on the same
pieces.
"""

__all__ = ["session"]
