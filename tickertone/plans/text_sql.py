"""DuckDB SQL equivalents of the queries in `plans.text`."""

from tickertone.plans.shared_sql import (
    HAN_RANGE,
    RAW_SENTENCES,
    WHITESPACE_CHARS,
    TITLED_POSTS,
    weights,
    words,
)

_STRIPPED = f"[regexp_replace(p, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') FOR p IN string_split(text, ' ')]"
_TOKENS = f"[token FOR token IN {_STRIPPED} IF token <> '']"

CORPUS_TOKENS = f"SELECT doc_id, label, {_TOKENS} AS tokens FROM corpus"

BALANCED_CORPUS = """
    SELECT doc_id, label, text, place + if(label = 1, 0, class_size) AS sample_no
    FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY doc_id) AS place,
                 (SELECT least(count(*) FILTER (label = 1), count(*) FILTER (label = 0)) FROM corpus)
                     AS class_size
          FROM corpus)
    WHERE place <= class_size"""

WORD_DICTIONARY = f"""
    SELECT word, count(*) AS freq, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT unnest({_TOKENS}) AS word FROM corpus) GROUP BY word"""

CHARACTERS_AND_RUNS = f"""
    SELECT line_id, regexp_extract_all(sentence, '[{HAN_RANGE}]|[^{HAN_RANGE}{WHITESPACE_CHARS}]+') AS words FROM ({RAW_SENTENCES})"""

CORPUS_IDF = f"""
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_no, doc_freq,
           ln((1 + (SELECT count(*) FROM corpus)) / (1 + doc_freq)) + 1 AS idf
    FROM (SELECT term, count(DISTINCT doc_id) AS doc_freq
          FROM (SELECT doc_id, unnest({_TOKENS}) AS term FROM corpus) GROUP BY term)"""

CORPUS_TFIDF = f"""
    SELECT doc_id, term, term_count, weight
    FROM ({weights("SELECT * FROM corpus", _TOKENS, "doc_id", f"({CORPUS_IDF})")})"""

POST_TFIDF = f"SELECT seq, term, term_count, weight FROM ({weights(TITLED_POSTS, words('title'))})"
