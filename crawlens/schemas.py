"""Declared schemas of the input tables and stored results.

Reading with a declared schema keeps a job independent of footer inference and makes a
missing or retyped column fail at read time instead of deep inside a plan.
"""

from pyspark.sql import types as T

CRAWLS = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("segments", T.IntegerType()),
])

URL_INDEX = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("url_surtkey", T.StringType()),
    T.StructField("url_host_name", T.StringType()),
    T.StructField("url_host_tld", T.StringType()),
    T.StructField("url_host_registered_domain", T.StringType()),
    T.StructField("fetch_time", T.TimestampType()),
    T.StructField("fetch_status", T.IntegerType()),
    T.StructField("content_mime_type", T.StringType()),
    T.StructField("content_charset", T.StringType()),
    T.StructField("content_languages", T.StringType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("warc_record_offset", T.IntegerType()),
    T.StructField("warc_record_length", T.IntegerType()),
    T.StructField("warc_segment", T.StringType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("subset", T.StringType()),
])

WET_RECORDS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("warc_type", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("record_date", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("identified_languages", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

WAT_RECORDS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("warc_type", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("record_date", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("payload", T.StringType()),
])

EMOTION_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("emotion", T.StringType()),
])

EMOTION_EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("emotion", T.StringType()),
    T.StructField("source", T.StringType()),
])

# The parts of a WAT JSON document that the link and metadata jobs read.  Any key may be
# absent; from_json leaves absent keys null.
_URL_ENTRY = T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))
WAT_ENVELOPE = T.StructType([
    T.StructField("Envelope", T.StructType([
        T.StructField("WARC-Header-Metadata", T.StructType([
            T.StructField("WARC-Type", T.StringType()),
            T.StructField("WARC-Target-URI", T.StringType()),
        ])),
        T.StructField("Payload-Metadata", T.StructType([
            T.StructField("HTTP-Response-Metadata", T.StructType([
                T.StructField("Headers", T.MapType(T.StringType(), T.StringType())),
                T.StructField("HTML-Metadata", T.StructType([
                    T.StructField("Head", T.StructType([
                        T.StructField("Base", T.StringType()),
                        T.StructField("Link", _URL_ENTRY),
                        T.StructField("Scripts", _URL_ENTRY),
                    ])),
                    T.StructField("Links", _URL_ENTRY),
                ])),
            ])),
        ])),
    ])),
])

# Stored stage results; each is partitioned by crawl.
WORD_FREQUENCY = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("word_frequency", T.DoubleType()),
    T.StructField("crawl", T.StringType()),
])

PAGE_KEYWORDS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("crawl", T.StringType()),
])

RANK_VERTICES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pagerank", T.DoubleType()),
    T.StructField("crawl", T.StringType()),
])

RANK_EDGES = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("crawl", T.StringType()),
])

PT_SCORE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("pt_score", T.DoubleType()),
    T.StructField("crawl", T.StringType()),
])
