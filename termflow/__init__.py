"""termflow: text, key/value and message-stream analytics on Spark DataFrames.

Jobs read Parquet tables (or folders of text files, or streams of either),
express their work with DataFrame and SQL operators, and return DataFrames.
See the README for the list of jobs.
"""

__version__ = "0.1.0"
