"""Study parameters.

The defaults describe the original study: UK news pages about COVID-19 across the 21
crawls from 2020-10 to 2022-33.  Every operator takes these values as arguments, so a
different topic, domain or section is a different ``StudyConfig``.
"""

from __future__ import annotations

from dataclasses import dataclass

# URL terms of the first exploratory filter, matched with exact case.
EXPLORE_URL_TERMS = ("covid", "coronavirus", "epidemic", "pneumonia")

# Text terms whose hits measure a page's relevance.
TEXT_TERMS = ("coronavirus", "covid")

# The six emotion labels, and the ones read as negative.
EMOTIONS = ("sadness", "joy", "love", "anger", "fear", "surprise")
NEGATIVE_EMOTIONS = ("sadness", "anger", "fear")


@dataclass(frozen=True)
class StudyConfig:
    """What a topic study selects and scores."""

    tld: str = "uk"
    term: str = "covid"
    section: str = "/news/"
    text_terms: tuple[str, ...] = TEXT_TERMS
    crawls: tuple[str, ...] | None = None
    sample_fraction: float = 1.0
    sample_seed: int = 0
    pagerank_reset: float = 0.15
    pagerank_iterations: int = 10
    cloud_words: int = 200
