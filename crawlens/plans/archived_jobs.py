"""Jobs on raw archive files, the form in which crawls arrive: the whole topic study, and
what can be asked of the page texts in them.

Archives are chosen by path, and a fixed-size filter of wanted URLs drops the records of
all other pages where they are unpacked.  The exact join with the pages comes after it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens import schemas
from crawlens.config import TEXT_TERMS
from crawlens.functions.text import is_valid_utf8, term_frequency
from crawlens.operators import emotion, graph, links, ranking, records, selection, words
from crawlens.plans.emotion_jobs import trained_classifier
from crawlens.plans.index_jobs import topic_pages
from crawlens.plans.link_jobs import page_graph, pt_score_of
from crawlens.plans.text_jobs import crawl_ids_list, parameters_of
from crawlens.session import new_run_dir, results_root, stored
from crawlens.sources.archives import UrlFilter, read_indexed, record_index, records_of_contents
from crawlens.sources.storage import CrawlTable
from crawlens.sources.tables import index_scan, read_emotion_lexicon, table_path

#: Archive paths that are sent to the scan; with more of them the URL filter alone decides.
MOST_PATHS = 100_000


def read_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema("path string, data binary").parquet(table_path(tables_dir, "archive_files"))


def wanted_pages(pages: DataFrame) -> DataFrame:
    """Pages with their archive paths, stored since every fetch reads them several times."""
    return stored(records.page_inputs(pages), "wanted-pages")


def _records(spark: SparkSession, tables_dir: str, pages: DataFrame, path: str) -> DataFrame:
    """Records of wanted pages from the archives that the column ``path`` names, in the form of the record tables."""
    paths = stored(pages.select(F.col(path).alias("path")).distinct(), "wanted-archives")
    files = read_archive_files(spark, tables_dir)
    if paths.count() <= MOST_PATHS:
        files = files.join(F.broadcast(paths), "path", "left_semi")
    found = records_of_contents(files, UrlFilter(pages))
    # The payload of a damaged record is null, and so is its length: it counts as unusable.
    return found.select(F.col("path").alias("file"), "record_no", "warc_type", "target_uri", "payload", F.octet_length("payload").alias("content_length"))


def archived_text(spark: SparkSession, tables_dir: str, pages: DataFrame) -> DataFrame:
    """(crawl, url, text) of the pages whose first text record is whole."""
    return records.fetch_text(pages, _records(spark, tables_dir, pages, "wet_file"))


def archived_metadata(spark: SparkSession, tables_dir: str, pages: DataFrame) -> DataFrame:
    """(crawl, url, record_no, payload): each page's first whole response record."""
    wat = _records(spark, tables_dir, pages, "wat_file").withColumn("payload", F.col("payload").cast("string"))
    return records.fetch_metadata(pages, wat)


def topic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of all topic pages, stored once for the steps that follow."""
    return stored(archived_text(spark, tables_dir, wanted_pages(topic_pages(spark, tables_dir))), "archived-texts")


def study_from_archives(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, out_root: str | None = None) -> DataFrame:
    """Relevance, link importance, PT score and emotion of every topic page, from raw archives.

    Relevance, ranked vertices, weighted edges and PT scores are stored per crawl in a
    folder of this study's own.  One row per page that has text and metadata; positions
    run from 1 per crawl, by PT score (six decimals) and URL."""
    root = out_root or f"{results_root(spark, tables_dir)}/archives"
    ids = crawl_ids_list(spark, tables_dir, crawls)
    pages = wanted_pages(topic_pages(spark, tables_dir, ids))
    text = stored(archived_text(spark, tables_dir, pages), "archived-texts")
    vertices, edges = page_graph(stored(archived_metadata(spark, tables_dir, pages), "archived-metadata"))

    def store(name: str, schema, df: DataFrame, parameters: str = "") -> DataFrame:
        table = CrawlTable(spark, root, name, schema)
        table.replace(df, ids, parameters)
        return table.read(ids)

    frequency = store("news_word_frequency", schemas.WORD_FREQUENCY, text.select("crawl", "url", term_frequency(F.col("text"), TEXT_TERMS)), parameters_of(TEXT_TERMS))
    store("pagerank/edges", schemas.RANK_EDGES, links.edge_weights(edges))
    ranks = store("pagerank/vertices", schemas.RANK_VERTICES, graph.pagerank(edges, vertices))
    scores = store("PT_score", schemas.PT_SCORE, pt_score_of(frequency, ranks))
    felt = emotion.lexicon_emotion(text, read_emotion_lexicon(spark, tables_dir)).drop("hits")
    found = frequency.join(ranks.withColumnRenamed("id", "url"), ["crawl", "url"]).join(scores, ["crawl", "url"]).join(felt, ["crawl", "url"], "left")
    found = found.select("crawl", "url", "word_frequency", "pagerank", "pt_score", "emotion")
    return ranking.positions_within(found, "crawl", [F.desc(F.round("pt_score", 6)), F.asc("url")])


def rising_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The words that gain most ground on topic pages from one crawl to the next."""
    return words.rising_words(topic_texts(spark, tables_dir), k)


def article_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each article's text differs from the one in the crawl before."""
    return words.article_revisions(topic_texts(spark, tables_dir), TEXT_TERMS)


SEARCH_REQUESTS = ("vaccine school", "hospital staff", "Lockdown rules travel")


def search_pages(spark: SparkSession, tables_dir: str, requests: Iterable[str] = SEARCH_REQUESTS, k: int = 10, index_dir: str | None = None) -> DataFrame:
    """The best pages for each search request.

    The word index is stored sorted by word, so a request reads only the blocks of its own
    words.  ``index_dir`` names an index stored earlier, to be searched again."""
    root = index_dir or new_run_dir(spark, "word-index")
    if index_dir is None:
        words.word_index(topic_texts(spark, tables_dir)).repartitionByRange("word", "crawl", "url").sortWithinPartitions("word").write.parquet(f"{root}/words")
        lengths = spark.read.parquet(f"{root}/words").groupBy("crawl", "url").agg(F.first("length").alias("length"))
        lengths.agg(F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).write.parquet(f"{root}/totals")
    pages, length = spark.read.parquet(f"{root}/totals").select("pages", "words").first()
    return words.search(spark.read.parquet(f"{root}/words"), pages, length, list(requests), k)


def emotional_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence of the emotion study's pages with its emotion and all scores."""
    captures = selection.filter_url_any(selection.filter_tld(index_scan(spark, tables_dir), "uk"), ["coronavirus"])
    texts = archived_text(spark, tables_dir, wanted_pages(captures))
    return emotion.sentence_emotions(trained_classifier(spark, tables_dir), texts)


def read_archived_pages(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Text and metadata records of topic pages, read singly through a stored record index.

    One row per page and record: crawl, url, kind, path, record_offset, record_length,
    payload.  ``index_dir`` names an index stored earlier."""
    files = read_archive_files(spark, tables_dir)
    if index_dir is None:
        index_dir = new_run_dir(spark, "record-index")
        record_index(files).write.parquet(index_dir)
    index = spark.read.parquet(index_dir)
    pages = wanted_pages(topic_pages(spark, tables_dir))
    kinds = F.array(F.struct(F.lit("text").alias("kind"), F.col("wet_file").alias("path"), F.lit("conversion").alias("warc_type")), F.struct(F.lit("metadata").alias("kind"), F.col("wat_file").alias("path"), F.lit("metadata").alias("warc_type")))
    asked = pages.select("crawl", F.col("url").alias("target_uri"), F.explode(kinds).alias("one")).select("crawl", "target_uri", "one.*")
    entries = index.join(asked, ["path", "warc_type", "target_uri"])
    # The first text record counts even if it is damaged; of the metadata records the first whole response does.
    first_text = entries.where("kind = 'text'").groupBy("crawl", "target_uri", "kind", "path").agg(F.min_by(F.struct("record_no", "offset", "length", "status"), "record_no").alias("r"))
    columns = ["crawl", "target_uri", "kind", "path", "record_no", "offset", "length"]
    chosen = first_text.where("r.status = 'ok'").select("crawl", "target_uri", "kind", "path", "r.*").select(columns)
    chosen = stored(chosen.union(entries.where("kind = 'metadata' and status = 'ok'").select(columns)), "wanted-records")
    read = read_indexed(files, chosen)
    body = F.col("payload").cast("string")
    response = records.json_ok(body) & (F.get_json_object(body, "$.Envelope.WARC-Header-Metadata.WARC-Type") == "response")
    usable = read.where(F.when(F.col("kind") == "text", is_valid_utf8(F.col("payload"))).otherwise(response))
    best = usable.groupBy("crawl", "target_uri", "kind").agg(F.min_by(F.struct("path", F.col("offset").alias("record_offset"), F.col("length").alias("record_length"), "payload"), "record_no").alias("r"))
    return best.select("crawl", F.col("target_uri").alias("url"), "kind", "r.*")
