"""textloom: turn text corpora and triple files into sentences, mentions,
coreference clusters and knowledge graphs with Spark DataFrames.

Subpackages:

- ``functions``: column expressions (white space, segmentation, tokens, CSV fields).
- ``sources``: readers for deliveries, text files and CSV files; table writers.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: the named queries and whole jobs, each a function of (spark, data_dir).
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
