"""DuckDB reference SQL for the `plans.sequences` queries that do not involve randomness."""

from tickertone.plans.shared_sql import (
    DECIMAL_PATTERN,
    RAW_SENTENCES,
    split_characters_sql,
    words,
)

SENTENCES_AND_LABELS = """
    SELECT line_id, file_name, sentence, label,
           CASE WHEN len(fields) > 2 THEN 'too_many_fields'
                WHEN sentence IS NOT NULL AND label IS NOT NULL THEN 'labelled'
                WHEN sentence IS NOT NULL THEN 'unlabelled'
                WHEN label IS NOT NULL THEN 'no_sentence' ELSE 'blank' END AS status
    FROM (SELECT *, string_split(raw_line, ' ') AS fields,
                 CASE WHEN len(fields) <= 2 THEN nullif(fields[1], '') END AS sentence,
                 CASE WHEN len(fields) <= 2 THEN nullif(fields[2], '') END AS label
          FROM sentence_lines)"""

TRAINING_VOCABULARIES = f"""
    WITH train AS (SELECT * FROM ({SENTENCES_AND_LABELS}) WHERE file_name = 'train'),
    entries AS (
        SELECT 'token2id' AS file_name, unnest({split_characters_sql("sentence")}) AS token FROM train
        UNION SELECT 'label2id', label FROM train WHERE label <> '<PAD>')
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY token) AS token_id FROM entries
    UNION ALL SELECT 'token2id', '<PAD>', 0
    UNION ALL SELECT 'label2id', '<PAD>', 0
    UNION ALL SELECT 'token2id', '<UNK>', count(*) + 1 FROM entries WHERE file_name = 'token2id'"""

_SAVED_TOKENS = "SELECT token, token_id FROM saved_vocab WHERE file_name = 'token2id'"
_SAVED_LABELS = "SELECT token, token_id FROM saved_vocab WHERE file_name = 'label2id'"
_BUILT_TOKENS = f"SELECT token, token_id FROM ({TRAINING_VOCABULARIES}) WHERE file_name = 'token2id'"


def _token_id_sql(token: str, vocab_sql: str = _SAVED_TOKENS) -> str:
    return f"(SELECT token_id FROM ({vocab_sql}) WHERE token = '{token}')"


def _encode_sql(
    source_sql: str, text_expr: str, key: str, vocab_sql: str = _SAVED_TOKENS
) -> str:
    """Return SQL that adds the text's first 300 `tokens`, plus their `ids` and `known` (null if it has no tokens)."""
    tokenized_sql = f"SELECT *, {split_characters_sql(text_expr)}[1:300] AS tokens FROM ({source_sql})"
    return f"""
        SELECT * FROM ({tokenized_sql})
        LEFT JOIN (
            SELECT {key}, list(coalesce(token_id, {_token_id_sql("<UNK>", vocab_sql)}) ORDER BY place) AS ids,
                   list(if(token_id IS NULL, '<UNK>', token) ORDER BY place) AS known
            FROM (SELECT {key}, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
                  FROM ({tokenized_sql}))
            LEFT JOIN ({vocab_sql}) USING (token) GROUP BY {key}) USING ({key})"""


_TRAIN_AND_DEV = f"SELECT * FROM ({SENTENCES_AND_LABELS}) WHERE file_name <> 'test' AND sentence IS NOT NULL"

SETS_FROM_SCRATCH = f"""
    SELECT line_id, file_name, list_resize(ids, 300, 0) AS token_ids,
           len([token FOR token IN known IF token = '<UNK>'])::INT AS n_unknown,
           array_to_string(known, '') AS decoded
    FROM ({_encode_sql(_TRAIN_AND_DEV, "sentence", "line_id", _BUILT_TOKENS)})"""

_TEST = f"SELECT * FROM ({SENTENCES_AND_LABELS}) WHERE file_name = 'test' AND status <> 'too_many_fields'"

ENCODED_TEST_SET = f"""
    SELECT line_id, tokens, list_resize(coalesce(ids, [-1]), 300, {_token_id_sql("<PAD>")}) AS token_ids
    FROM ({_encode_sql(_TEST, "coalesce(sentence, '')", "line_id")})"""

PREDICTION_INPUTS = f"""
    SELECT seq, len(tokens)::INT AS n_chars, list_resize(tokens, 300, 'x') AS tokens,
           list_resize(coalesce(ids, []), 300, {_token_id_sql("<PAD>")}) AS token_ids,
           {_token_id_sql("O", _SAVED_LABELS)} AS label_id
    FROM ({_encode_sql("SELECT * FROM posts WHERE title IS NOT NULL", "replace(title, ' ', '')", "seq")})"""

CHARACTER_IDS = f"""
    SELECT line_id, char_no::INT AS char_no, token, coalesce(token_id, {_token_id_sql("<UNK>")}) AS token_id
    FROM (SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS char_no
          FROM (SELECT line_id, {split_characters_sql("sentence")} AS tokens FROM ({RAW_SENTENCES})))
    LEFT JOIN ({_SAVED_TOKENS}) USING (token)
    UNION ALL SELECT line_id, 1, NULL, -1 FROM ({RAW_SENTENCES}) WHERE sentence = ''"""

SENTENCE_FILE_REPORT = f"""
    WITH lines AS ({SENTENCES_AND_LABELS}),
    occurrences AS (SELECT file_name, unnest({split_characters_sql("sentence")}) AS token FROM lines)
    SELECT file_name, count(*) AS n_lines, count(sentence) AS n_sentences,
           coalesce(sum(length(sentence)), 0)::BIGINT AS n_chars,
           (SELECT count(*) FROM occurrences ANTI JOIN ({_SAVED_TOKENS}) USING (token)
            WHERE file_name = lines.file_name) AS n_unknown_chars,
           count(*) FILTER (length(sentence) > 300) AS n_too_long,
           count(sentence) FILTER (label IS NOT NULL AND label NOT IN (SELECT token FROM ({_SAVED_LABELS})))
               AS n_unknown_labels,
           max(length(sentence))::INT AS max_length
    FROM lines GROUP BY file_name"""

EMBEDDING_LINES = f"""
    SELECT line_id, token, n_values,
           coalesce(fault, if(line_id < max(line_id) OVER (PARTITION BY token, fault), 'replaced', 'ok'))
               AS status,
           CASE WHEN fault IS NULL THEN [try_cast(value AS DOUBLE) FOR value IN pieces[2:]] END AS vector
    FROM (SELECT line_id, pieces, pieces[1] AS token, len(pieces[2:])::INT AS n_values,
                 CASE WHEN len(pieces) = 0 THEN 'blank' WHEN n_values <> 200 THEN 'wrong_dimension'
                      WHEN false IN [regexp_full_match(value, '{DECIMAL_PATTERN}') FOR value IN pieces[2:]]
                      THEN 'bad_number' END AS fault
          FROM (SELECT line_id, {words("raw_line")} AS pieces FROM embedding_lines))"""
