"""linkloom: link analysis of wiki-style corpora on Apache Spark.

The library reads raw page lines, extracts each page's title and ordered
links, ranks pages by repeated damped rank passing, and offers graph
reports, edit-feed processing and rank-state tooling around that core.
Every operator is a function over Spark DataFrames built from Spark's
own relational operators, so the same code runs locally and on a cluster.
"""

DAMPING = 0.85
ROUNDS = 10
