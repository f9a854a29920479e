"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a query over the stored tables registered as views under
their names (``card_txns``, ``txn_lines``, ``label_feedback``, ``score_log``,
``model_weights``, ``forest_nodes``). The test suite runs these in DuckDB and
compares them with the Spark jobs of the same name. Queries whose result
depends on a model fit have no SQL form and no entry here.
"""

from __future__ import annotations

from tabclass.columns import CSV_COLUMNS, FEATURES, HEADER_COLUMNS, TXN_COLUMNS

_ALL_COLS = ", ".join(TXN_COLUMNS)


def _all(pred: str, cols: list[str]) -> str:
    return " AND ".join(pred.format(c=c) for c in cols)


# Present = not null and not NaN (infinities count). Written with isfinite and
# isinf because DuckDB may fold isnan over Parquet columns to false from
# column statistics, which leave NaN out.
PRESENT_FEATURES = _all("coalesce(isfinite({c}) OR isinf({c}), false)", FEATURES)
FINITE_FEATURES = _all("coalesce(isfinite({c}), false)", FEATURES)
PRESENT_LABEL = "coalesce(isfinite(Class) OR isinf(Class), false)"

# Each transaction once (copies are identical, so any copy is the row).
DEDUPED = f"SELECT {_ALL_COLS} FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) = 1"

CLEAN = f"SELECT * FROM ({DEDUPED}) WHERE {FINITE_FEATURES} AND Class IN (0.0, 1.0)"

TXN_DEDUPE = DEDUPED

CLEAN_TRANSACTIONS = CLEAN

CLEAN_REJECT_SUMMARY = f"""
WITH per AS (
  SELECT txn_id, count(*) AS copies,
         any_value(CASE
           WHEN NOT ({PRESENT_FEATURES}) THEN 'missing_feature'
           WHEN NOT ({FINITE_FEATURES}) THEN 'infinite_feature'
           WHEN NOT {PRESENT_LABEL} THEN 'missing_label'
           WHEN Class NOT IN (0.0, 1.0) THEN 'bad_label'
           ELSE 'kept' END) AS reason
  FROM card_txns GROUP BY txn_id
)
SELECT reason, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT reason, 1 AS n FROM per
  UNION ALL SELECT 'repeat' AS reason, copies - 1 AS n FROM per WHERE copies > 1
) GROUP BY reason
"""

DROP_MISSING = f"SELECT {_ALL_COLS} FROM card_txns WHERE {PRESENT_FEATURES} AND {PRESENT_LABEL}"

FILTER_BINARY_LABEL = f"SELECT {_ALL_COLS} FROM card_txns WHERE Class IN (0.0, 1.0)"

# A decimal or scientific number (the same pattern the Spark code uses).
NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

CAST_LABEL = f"""
SELECT feedback_id, txn_id, reported_ts,
       CASE WHEN regexp_full_match(trim(label_text), '{NUMBER}')
            THEN TRY_CAST(trim(label_text) AS DOUBLE) END AS label
FROM label_feedback
"""

_FEATURE_LIST = "[" + ", ".join(FEATURES) + "]"

TRAINING_MATRIX = f"SELECT txn_id, {_FEATURE_LIST} AS features, Class AS label FROM ({CLEAN})"

ASSEMBLE_FEATURES = f"SELECT txn_id, {_FEATURE_LIST} AS features FROM ({DEDUPED}) WHERE {PRESENT_FEATURES}"

_DICT_ROWS = f"SELECT * FROM ({DEDUPED}) WHERE {PRESENT_FEATURES} AND {PRESENT_LABEL}"

LABEL_INDEX_FIT = f"""
SELECT label, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, label) - 1 AS INTEGER) AS label_index
FROM (SELECT CAST(Class AS VARCHAR) AS label, count(*) AS n_rows FROM ({_DICT_ROWS}) GROUP BY 1)
"""

LABEL_ENCODE = f"""
WITH d AS ({LABEL_INDEX_FIT})
SELECT r.txn_id, r.Class, CAST(d.label_index AS DOUBLE) AS indexedLabel
FROM ({_DICT_ROWS}) r JOIN d ON CAST(r.Class AS VARCHAR) = d.label
"""

_CLEAN_DICT = f"""
SELECT label, row_number() OVER (ORDER BY n_rows DESC, label) - 1 AS label_index
FROM (SELECT CAST(Class AS VARCHAR) AS label, count(*) AS n_rows FROM ({CLEAN}) GROUP BY 1)
"""

LABEL_DECODE = f"""
WITH d AS ({_CLEAN_DICT})
SELECT s.score_id, s.model_id, s.prediction, d.label AS predictedLabel
FROM (SELECT score_id, model_id, CASE WHEN score > 0.5 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction
      FROM score_log WHERE score IS NOT NULL) s
LEFT JOIN d ON d.label_index = CAST(s.prediction AS BIGINT)
"""


def split_bucket_sql(key: str, seed: int) -> str:
    return f"(CAST(('0x' || substr(md5('split{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) % 10000)"


TRAIN_TEST_SPLIT = f"""
SELECT txn_id, CASE WHEN {split_bucket_sql('txn_id', 42)} < 7000 THEN 'train' ELSE 'test' END AS subset
FROM ({CLEAN})
"""

_VALID_REPORTS = f"""
SELECT DISTINCT feedback_id, txn_id, reported_ts, label FROM ({CAST_LABEL})
WHERE label IN (0.0, 1.0) AND txn_id IN (SELECT txn_id FROM card_txns)
"""

LABEL_FEEDBACK_MERGE = f"""
WITH txns AS (SELECT txn_id, any_value(Class) AS Class FROM card_txns GROUP BY txn_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY reported_ts DESC, feedback_id DESC) AS rn,
         count(*) OVER (PARTITION BY txn_id) AS n
  FROM ({_VALID_REPORTS})
)
SELECT t.txn_id,
       CASE WHEN r.txn_id IS NOT NULL THEN r.label ELSE t.Class END AS label,
       CASE WHEN r.txn_id IS NOT NULL THEN 'feedback' ELSE 'feed' END AS label_source,
       r.feedback_id, r.reported_ts AS label_ts,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_reports
FROM txns t LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON t.txn_id = r.txn_id
"""

SCORE_LOG_LATEST = """
SELECT score_id, txn_id, model_id, scored_ts, score FROM score_log WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id, model_id ORDER BY scored_ts DESC, score_id DESC) = 1
"""

# Current scores joined to the feed's 0/1 label.
PAIRS = f"""
SELECT l.txn_id, l.model_id, l.score, l.scored_ts, t.Class AS y, t.event_ts, t.merchant_id
FROM ({SCORE_LOG_LATEST}) l
JOIN (SELECT txn_id, any_value(Class) AS Class, any_value(event_ts) AS event_ts,
             any_value(merchant_id) AS merchant_id
      FROM card_txns GROUP BY txn_id) t ON l.txn_id = t.txn_id
WHERE t.Class IN (0.0, 1.0)
"""

_COUNTS = """
CAST(count(*) FILTER (WHERE y = 1 AND score > 0.5) AS BIGINT) AS tp,
CAST(count(*) FILTER (WHERE y = 0 AND score > 0.5) AS BIGINT) AS fp,
CAST(count(*) FILTER (WHERE y = 1 AND NOT score > 0.5) AS BIGINT) AS fn,
CAST(count(*) FILTER (WHERE y = 0 AND NOT score > 0.5) AS BIGINT) AS tn
"""

_HARD_AUC = "(CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + CAST(tn AS DOUBLE) / nullif(tn + fp, 0)) / 2"

_LOG_LOSS = (
    "avg(-(y * ln(least(greatest(score, 1e-7), 1 - 1e-7)) "
    "+ (1 - y) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7))))"
)

HARD_AUC = f"""
SELECT model_id, tp, fp, fn, tn, {_HARD_AUC} AS hard_auc
FROM (SELECT model_id, {_COUNTS} FROM ({PAIRS}) GROUP BY model_id)
"""

BINARY_ACCURACY = f"""
SELECT model_id, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN (score > 0.5) = (y = 1) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS accuracy
FROM ({PAIRS}) GROUP BY model_id
"""

BINARY_CROSS_ENTROPY = f"""
SELECT model_id, CAST(count(*) AS BIGINT) AS n, {_LOG_LOSS} AS log_loss FROM ({PAIRS}) GROUP BY model_id
"""

HOLDOUT_ERROR = f"""
WITH c AS (SELECT model_id, count(*) AS n, {_COUNTS} FROM ({PAIRS}) GROUP BY model_id)
SELECT model_id, 'hard_auc' AS metric, 1 - {_HARD_AUC} AS test_error FROM c
UNION ALL
SELECT model_id, 'accuracy' AS metric, 1 - CAST(tp + tn AS DOUBLE) / n AS test_error FROM c
"""

CONFUSION_COUNTS = f"""
WITH t AS (SELECT CAST(unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS DOUBLE) AS threshold),
c AS (
  SELECT p.model_id, t.threshold,
    CAST(count(*) FILTER (WHERE y = 1 AND score > t.threshold) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE y = 0 AND score > t.threshold) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE y = 1 AND NOT score > t.threshold) AS BIGINT) AS fn,
    CAST(count(*) FILTER (WHERE y = 0 AND NOT score > t.threshold) AS BIGINT) AS tn
  FROM ({PAIRS}) p, t GROUP BY p.model_id, t.threshold
)
SELECT model_id, threshold, tp, fp, fn, tn,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall
FROM c
"""


def ranking_auc_sql(pairs: str, keys: list[str]) -> str:
    """Exact ROC area per group from per-score level counts."""
    k = ", ".join(keys)
    return f"""
WITH lv AS (
  SELECT {k}, score, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS neg
  FROM ({pairs}) GROUP BY {k}, score
),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {k} ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM lv
)
SELECT {k}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       sum(pos * (below + 0.5 * neg)) / nullif(CAST(sum(pos) AS DOUBLE) * sum(neg), 0) AS ranking_auc
FROM cum GROUP BY {k}
"""


RANKING_AUC = ranking_auc_sql(PAIRS, ["model_id"])

ROC_CURVE = f"""
WITH lv AS (
  SELECT model_id, score, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS neg
  FROM ({PAIRS}) GROUP BY model_id, score
)
SELECT model_id, score AS threshold,
  sum(pos) OVER (PARTITION BY model_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
    / nullif(CAST(sum(pos) OVER (PARTITION BY model_id) AS DOUBLE), 0) AS tpr,
  sum(neg) OVER (PARTITION BY model_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
    / nullif(CAST(sum(neg) OVER (PARTITION BY model_id) AS DOUBLE), 0) AS fpr
FROM lv
"""

MODEL_METRICS_FROM_LOG = f"""
WITH c AS (SELECT model_id, CAST(count(*) AS BIGINT) AS n, {_COUNTS}, {_LOG_LOSS} AS log_loss
           FROM ({PAIRS}) GROUP BY model_id),
a AS ({RANKING_AUC})
SELECT c.model_id, n, tp, fp, fn, tn, {_HARD_AUC} AS hard_auc, a.ranking_auc,
       CAST(tp + tn AS DOUBLE) / n AS accuracy, log_loss,
       CAST(rank() OVER (ORDER BY a.ranking_auc DESC NULLS LAST) AS INTEGER) AS auc_rank
FROM c JOIN a ON c.model_id = a.model_id
"""

_DAILY_PAIRS = f"SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS day FROM ({PAIRS})"

DAILY_MODEL_METRICS = f"""
WITH c AS (SELECT model_id, day, CAST(count(*) AS BIGINT) AS n, {_COUNTS}, {_LOG_LOSS} AS log_loss
           FROM ({_DAILY_PAIRS}) GROUP BY model_id, day),
a AS ({ranking_auc_sql(_DAILY_PAIRS, ["model_id", "day"])})
SELECT c.model_id, c.day, n, CAST(tp + fn AS BIGINT) AS n_fraud, a.ranking_auc, {_HARD_AUC} AS hard_auc, log_loss
FROM c JOIN a ON c.model_id = a.model_id AND c.day = a.day
"""

MERCHANT_CAPTURE_RATES = f"""
SELECT model_id, merchant_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE y = 1 AND score > 0.5) AS BIGINT) AS caught,
       CAST(count(*) FILTER (WHERE y = 0 AND score > 0.5) AS BIGINT) AS false_alarms,
       CAST(count(*) FILTER (WHERE y = 1 AND score > 0.5) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE y = 1), 0) AS capture_rate
FROM ({PAIRS}) GROUP BY model_id, merchant_id
"""

_SCORABLE = f"SELECT * FROM ({DEDUPED}) WHERE {FINITE_FEATURES}"


def _weight(model_id: str, layer: int, unit: int, inp: int) -> str:
    return (
        f"(SELECT weight FROM model_weights WHERE model_id = '{model_id}' AND layer = {layer} "
        f"AND unit = {unit} AND input = {inp})"
    )


_LR_Z = " + ".join([_weight("lr-2026-02", 1, 0, -1)] + [f"{_weight('lr-2026-02', 1, 0, i)} * {c}" for i, c in enumerate(FEATURES)])

LOGREG_SCORE_SAVED = f"""
SELECT txn_id, probability, CASE WHEN probability > 0.5 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction
FROM (SELECT txn_id, 1 / (1 + exp(-({_LR_Z}))) AS probability FROM ({_SCORABLE}))
"""

_PARTS = " UNION ALL ".join(
    f"SELECT txn_id, probability, {i} AS place, '{c}' AS feature, {c} AS value, "
    f"{_weight('lr-2026-02', 1, 0, i)} * ({c} - (SELECT avg({c}) FROM scorable)) AS contribution FROM flagged"
    for i, c in enumerate(FEATURES)
)

ALERT_REASONS = f"""
WITH scorable AS MATERIALIZED ({_SCORABLE}),
flagged AS MATERIALIZED (SELECT *, 1 / (1 + exp(-({_LR_Z}))) AS probability FROM scorable WHERE 1 / (1 + exp(-({_LR_Z}))) > 0.5)
SELECT txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY contribution DESC, place) AS reason_rank, probability, feature, value, contribution
FROM ({_PARTS}) WHERE contribution > 0 QUALIFY reason_rank <= 3
"""

FOREST_SCORE_SAVED = f"""
WITH RECURSIVE s AS (SELECT txn_id, {_FEATURE_LIST} AS x FROM ({_SCORABLE})),
n AS (SELECT * FROM forest_nodes WHERE model_id = 'rf-2026-02'),
walk(txn_id, x, tree, node) AS (
  SELECT s.txn_id, s.x, t.tree, 0 FROM s, (SELECT DISTINCT tree FROM n) t
  UNION ALL
  SELECT w.txn_id, w.x, w.tree,
         CASE WHEN w.x[n.feature + 1] <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN n ON n.tree = w.tree AND n.node = w.node
  WHERE n.feature IS NOT NULL
)
SELECT txn_id, probability, CASE WHEN probability > 0.5 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction
FROM (SELECT w.txn_id, avg(n.fraud_share) AS probability
      FROM walk w JOIN n ON n.tree = w.tree AND n.node = w.node
      WHERE n.feature IS NULL GROUP BY w.txn_id)
"""

DENSE_NET_SCORE_SAVED = f"""
WITH s AS (SELECT txn_id, {_FEATURE_LIST} AS x FROM ({_SCORABLE})),
w AS (SELECT * FROM model_weights WHERE model_id = 'nn-2026-02'),
a0 AS (SELECT txn_id, i - 1 AS unit, x[i] AS a FROM s, range(1, {len(FEATURES) + 1}) r(i)),
z1 AS (SELECT a0.txn_id, w.unit, sum(w.weight * a0.a) AS z FROM a0 JOIN w ON w.layer = 1 AND w.input = a0.unit
       GROUP BY a0.txn_id, w.unit),
a1 AS (SELECT z1.txn_id, z1.unit, greatest(z1.z + b.weight, 0) AS a FROM z1
       JOIN w b ON b.layer = 1 AND b.input = -1 AND b.unit = z1.unit),
z2 AS (SELECT a1.txn_id, w.unit, sum(w.weight * a1.a) AS z FROM a1 JOIN w ON w.layer = 2 AND w.input = a1.unit
       GROUP BY a1.txn_id, w.unit),
a2 AS (SELECT z2.txn_id, z2.unit, greatest(z2.z + b.weight, 0) AS a FROM z2
       JOIN w b ON b.layer = 2 AND b.input = -1 AND b.unit = z2.unit),
z3 AS (SELECT a2.txn_id, sum(w.weight * a2.a) AS z FROM a2 JOIN w ON w.layer = 3 AND w.input = a2.unit
       GROUP BY a2.txn_id)
SELECT z3.txn_id, 1 / (1 + exp(-(z3.z + b.weight))) AS probability,
       CASE WHEN 1 / (1 + exp(-(z3.z + b.weight))) > 0.5 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS prediction
FROM z3 JOIN w b ON b.layer = 3 AND b.input = -1 AND b.unit = 0
"""

# ----------------------------------------------------------------- landing

_TOKENS_30 = ", ".join(
    f"""regexp_replace(coalesce(f[{i + 1}], ''), '^[ \\r]*(?:"(.*)"|(.*?))[ \\r]*$', '\\1\\2')"""
    for i in range(len(CSV_COLUMNS))
)
_SPECIAL = "lower({t}) IN ('nan', 'inf', 'infinity', '-inf', '-infinity')"


def _parse(t: str) -> str:
    return (
        f"CASE WHEN {t} <> '' AND (regexp_full_match({t}, '{NUMBER}') OR {_SPECIAL.format(t=t)}) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


LANDING_POSITIONAL_SCAN = f"""
WITH t AS (
  SELECT line_id, [{_TOKENS_30}] AS tok, len(f) AS n FROM (
    SELECT line_id, string_split(line, ',') AS f FROM txn_lines
    WHERE regexp_replace(line, '[ \\r]', '', 'g') <> ''
  )
)
SELECT line_id, {", ".join(f"CASE WHEN {i + 1} <= n THEN {_parse(f'tok[{i + 1}]')} END AS {c}" for i, c in enumerate(CSV_COLUMNS))}
FROM t
"""

_HEADER_SORTED = "[" + ", ".join(f"'{c}'" for c in sorted(h.lower() for h in HEADER_COLUMNS)) + "]"

_LAYOUT = f"""
SELECT batch_id,
       coalesce(len(names) = {len(HEADER_COLUMNS)} AND list_sort(names) = {_HEADER_SORTED}, false) AS has_header,
       names
FROM (
  SELECT batch_id,
         list_transform(string_split(regexp_replace(line, '^﻿', ''), ','),
                        lambda n: lower(regexp_replace(n, '^[ "]+|[ "]+$', '', 'g'))) AS names
  FROM txn_lines WHERE line_no = 1
)
"""

_TOK_31 = ", ".join(
    f"""regexp_replace(f[{i + 1}], '^ *(?:"(.*)"|(.*?)) *$', '\\1\\2')""" for i in range(len(HEADER_COLUMNS))
)

_CLASSIFIED = f"""
WITH lay AS ({_LAYOUT}),
j AS (
  SELECT l.line_id, l.batch_id, l.line_no, l.line, coalesce(y.has_header, false) AS has_header, y.names,
         string_split(regexp_replace(l.line, '\\r$', ''), ',') AS f
  FROM txn_lines l LEFT JOIN lay y ON l.batch_id = y.batch_id
),
k AS (
  SELECT *, CASE WHEN has_header THEN {len(HEADER_COLUMNS)} ELSE {len(CSV_COLUMNS)} END AS expected_fields,
         [{_TOK_31}] AS tok FROM j
),
v AS (
  SELECT *,
    list_bool_and(list_transform(tok[1:expected_fields],
      lambda t: t IS NULL OR t = '' OR regexp_full_match(t, '{NUMBER}') OR {_SPECIAL.format(t='t')})) AS ok
  FROM k
),
c AS (
  SELECT *, CASE
      WHEN has_header AND line_no = 1 THEN 'header'
      WHEN regexp_replace(line, '[ \\r]', '', 'g') = '' THEN 'blank'
      WHEN starts_with(ltrim(line), '#') THEN 'comment'
      WHEN len(f) <> expected_fields THEN 'field_count'
      WHEN NOT ok THEN 'unparsable'
      ELSE 'parsed' END AS status
  FROM v
)
SELECT line_id, batch_id, line_no, line, has_header, expected_fields, status,
  {", ".join(
      f"CASE WHEN status = 'parsed' THEN " + _parse(
          f"(CASE WHEN has_header THEN tok[list_position(names, '{h.lower()}')] ELSE "
          + (f"tok[{CSV_COLUMNS.index(h) + 1}]" if h in CSV_COLUMNS else "NULL") + " END)"
      ) + f" END AS {h}"
      for h in HEADER_COLUMNS
  )}
FROM c
"""

_PARSED_COLS = "line_id, batch_id, line_no, Time, " + ", ".join(CSV_COLUMNS)

LANDING_PARSE = f"SELECT {_PARSED_COLS} FROM ({_CLASSIFIED}) WHERE status = 'parsed'"

LANDING_QUARANTINE = (
    f"SELECT line_id, batch_id, line_no, line, status AS reason FROM ({_CLASSIFIED}) "
    "WHERE status NOT IN ('parsed', 'header')"
)

LANDING_BATCH_LAYOUT = f"""
SELECT batch_id, bool_or(has_header) AS has_header, CAST(max(expected_fields) AS INTEGER) AS expected_fields,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE status = 'parsed') AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE status NOT IN ('parsed', 'header')) AS BIGINT) AS n_quarantined,
       CAST(count(*) FILTER (WHERE status = 'parsed' AND NOT coalesce(Class IN (0.0, 1.0), false)) AS BIGINT)
         AS n_bad_label
FROM ({_CLASSIFIED}) GROUP BY batch_id
"""

LANDING_CLEAN = (
    f"SELECT line_id, batch_id, Time, {', '.join(CSV_COLUMNS)} FROM ({LANDING_PARSE}) "
    f"WHERE {FINITE_FEATURES} AND Class IN (0.0, 1.0)"
)

CARD_HISTORY_FEATURES = f"""
WITH txns AS (SELECT txn_id, card_id, merchant_id, event_ts, Amount FROM ({DEDUPED})),
frauds AS (
  SELECT t.merchant_id, min(r.reported_ts) AS reported_ts
  FROM ({CAST_LABEL}) r JOIN txns t ON r.txn_id = t.txn_id WHERE r.label = 1 GROUP BY t.merchant_id, t.txn_id
)
SELECT txn_id,
       count(*) OVER day AS card_n_24h,
       coalesce(sum(CASE WHEN isfinite(Amount) THEN Amount END) OVER day, 0) AS card_amount_24h,
       epoch_us(event_ts) / 1e6 - max(epoch_us(event_ts)) OVER earlier / 1e6 AS seconds_since_last,
       (SELECT count(*) FROM frauds f WHERE f.merchant_id = txns.merchant_id AND f.reported_ts < txns.event_ts) AS merchant_frauds_known
FROM txns
WINDOW day AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       earlier AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

# Each two scorers on the transactions both scored; a window up to the current score counts
# ties whole, so half of them is taken back.
_PLACED = ", ".join(
    f"(sum({other}) OVER (PARTITION BY a, b ORDER BY s{x} {order}) - sum({other}) OVER (PARTITION BY a, b, s{x}) / 2) "
    f"/ nullif(sum({other}) OVER (PARTITION BY a, b), 0) AS {name}_{x}"
    for name, other, order in (("pos", "1 - y", ""), ("neg", "y", "DESC"))
    for x in "ab"
)
COMPARE_SCORERS_PAIRED = f"""
WITH pairs AS ({PAIRS}),
shared AS (
  SELECT p.model_id AS a, q.model_id AS b, p.y, p.score AS sa, q.score AS sb
  FROM pairs p JOIN pairs q ON p.txn_id = q.txn_id AND p.model_id < q.model_id
),
placed AS (SELECT a, b, y, {_PLACED} FROM shared),
found AS (
  SELECT a AS model_a, b AS model_b, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg,
         avg(pos_a) FILTER (WHERE y = 1) AS auc_a, avg(pos_b) FILTER (WHERE y = 1) AS auc_b,
         var_samp(pos_a - pos_b) FILTER (WHERE y = 1) AS s_pos, var_samp(neg_a - neg_b) FILTER (WHERE y = 0) AS s_neg
  FROM placed GROUP BY a, b
)
SELECT model_a, model_b, n_pos, n_neg, auc_a, auc_b, auc_a - auc_b AS auc_diff, sqrt(s_pos / n_pos + s_neg / n_neg) AS std_error,
       (auc_a - auc_b) / nullif(sqrt(s_pos / n_pos + s_neg / n_neg), 0) AS z
FROM found
"""

# Query name -> reference SQL.
ALL: dict[str, str] = {
    "txn_dedupe": TXN_DEDUPE,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "clean_reject_summary": CLEAN_REJECT_SUMMARY,
    "drop_missing": DROP_MISSING,
    "filter_binary_label": FILTER_BINARY_LABEL,
    "cast_label": CAST_LABEL,
    "training_matrix": TRAINING_MATRIX,
    "assemble_features": ASSEMBLE_FEATURES,
    "label_index_fit": LABEL_INDEX_FIT,
    "label_encode": LABEL_ENCODE,
    "label_decode": LABEL_DECODE,
    "train_test_split": TRAIN_TEST_SPLIT,
    "label_feedback_merge": LABEL_FEEDBACK_MERGE,
    "score_log_latest": SCORE_LOG_LATEST,
    "hard_auc": HARD_AUC,
    "ranking_auc": RANKING_AUC,
    "binary_accuracy": BINARY_ACCURACY,
    "binary_cross_entropy": BINARY_CROSS_ENTROPY,
    "holdout_error": HOLDOUT_ERROR,
    "confusion_counts": CONFUSION_COUNTS,
    "roc_curve": ROC_CURVE,
    "model_metrics_from_log": MODEL_METRICS_FROM_LOG,
    "daily_model_metrics": DAILY_MODEL_METRICS,
    "merchant_capture_rates": MERCHANT_CAPTURE_RATES,
    "card_history_features": CARD_HISTORY_FEATURES,
    "compare_scorers_paired": COMPARE_SCORERS_PAIRED,
    "logreg_score_saved": LOGREG_SCORE_SAVED,
    "alert_reasons": ALERT_REASONS,
    "forest_score_saved": FOREST_SCORE_SAVED,
    "dense_net_score_saved": DENSE_NET_SCORE_SAVED,
    "landing_positional_scan": LANDING_POSITIONAL_SCAN,
    "landing_parse": LANDING_PARSE,
    "landing_quarantine": LANDING_QUARANTINE,
    "landing_batch_layout": LANDING_BATCH_LAYOUT,
    "landing_clean": LANDING_CLEAN,
}
