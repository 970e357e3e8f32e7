"""DuckDB SQL equivalents of the queries in `plans.training` that do not fit a model."""

from tickertone.plans.shared_sql import split_characters_sql, score_sql, words

_CONFUSION_MATRIX_SQL = """
    count(*) FILTER (label = 1 AND polarity = 1) AS tp, count(*) FILTER (label = 0 AND polarity = 1) AS fp,
    count(*) FILTER (label = 1 AND polarity = 0) AS fn, count(*) FILTER (label = 0 AND polarity = 0) AS tn"""

SAVED_MODEL_METRICS_SQL = f"""
    SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision_score,
           tp / nullif(tp + fn, 0) AS recall_score, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
    FROM (SELECT 'word' AS token_unit, {_CONFUSION_MATRIX_SQL}
          FROM ({score_sql("SELECT * FROM corpus", words("text"), "doc_id")})
          UNION ALL
          SELECT 'char', {_CONFUSION_MATRIX_SQL} FROM ({score_sql("SELECT * FROM corpus", split_characters_sql("text"), "doc_id")}))"""
