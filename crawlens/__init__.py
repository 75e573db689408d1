"""crawlens: topic analytics over web-crawl archives, written as Spark DataFrame jobs.

The package selects topic pages from a crawl's columnar URL index, follows them into the
text (WET) and metadata (WAT) records of the crawl's archive files, and scores them by
term frequency, link-graph PageRank, keywords and emotion.  Every operator is a function
from DataFrames to a DataFrame, keyed by ``crawl`` so many crawls run in one plan.
"""

from crawlens.config import StudyConfig

__all__ = ["StudyConfig"]
