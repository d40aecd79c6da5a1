"""Reference SQL (DuckDB dialect) for the analyses of defective stock; source tables are views."""

from __future__ import annotations

from depotflow.params import DEFAULT_REPORT as P
from depotflow.plans.supplier_sql import REPLY_ANSWER_ROWS_SQL

# Items at a branch in a period, compared with the period before.
DEFECTIVE_STOCK_FLOW_SQL = f"""
WITH held AS (SELECT branch_id, period, item_key FROM stock_register WHERE status_id = '{P.status_id}' AND item_key IS NOT NULL
  GROUP BY ALL HAVING sum(quantity) > 0),
steps AS (SELECT period, lag(period) OVER (ORDER BY period) AS before FROM (SELECT DISTINCT period FROM stock_register)),
seen AS (SELECT s.period, h.branch_id, h.item_key, h.period = s.period AS now FROM held h JOIN steps s ON h.period = s.period OR h.period = s.before),
told AS (SELECT *, EXISTS (SELECT 1 FROM seen o WHERE o.period = s.period AND o.item_key = s.item_key AND o.branch_id = s.branch_id AND o.now <> s.now) AS here,
  EXISTS (SELECT 1 FROM seen o WHERE o.period = s.period AND o.item_key = s.item_key AND o.now <> s.now) AS anywhere FROM seen s)
SELECT branch_id, period, count(*) FILTER (NOT now) AS opening_items, count(*) FILTER (now AND NOT anywhere) AS new_items,
  count(*) FILTER (now AND anywhere AND NOT here) AS moved_in, count(*) FILTER (NOT now AND anywhere AND NOT here) AS moved_out,
  count(*) FILTER (NOT now AND NOT anywhere) AS gone_items, count(*) FILTER (now) AS closing_items
FROM told GROUP BY branch_id, period
"""

_DAYS = "quantile_cont(CAST(epoch_us({k}) - epoch_us(ts) AS DOUBLE), {p}) / 86400e6 AS {k}_{name}_days"
_QUANTILES = ", ".join(f"count({k}) AS {k}_cases, {_DAYS.format(k=k, p=0.5, name='median')}, {_DAYS.format(k=k, p=0.9, name='p90')}" for k in ("op", "sog"))

# First op and sog document after each intake and up to the item's next one, by month of intake.
DEFECT_TURNAROUND_SQL = f"""
WITH intake AS (SELECT DISTINCT l.item_key, d.doc_ts AS ts FROM intake_lines l JOIN intake_docs d USING (doc_id) WHERE d.operation = '{P.intake_operation}'),
spans AS (SELECT *, lead(ts) OVER (PARTITION BY item_key ORDER BY ts) AS until FROM intake WHERE item_key IS NOT NULL),
docs AS (SELECT l.item_key, d.doc_ts, d.operation FROM defect_lines l JOIN defect_docs d USING (doc_id) WHERE d.posted),
cases AS (SELECT s.item_key, s.ts, min(d.doc_ts) FILTER (d.operation = '{P.op_operation}') AS op, min(d.doc_ts) FILTER (d.operation = '{P.sog_operation}') AS sog
  FROM spans s LEFT JOIN docs d ON d.item_key = s.item_key AND d.doc_ts > s.ts AND (s.until IS NULL OR d.doc_ts <= s.until) GROUP BY ALL)
SELECT CAST(date_trunc('month', ts) AS DATE) AS intake_month, count(*) AS cases, count(*) FILTER (op IS NULL AND sog IS NULL) AS waiting_cases, {_QUANTILES}
FROM cases GROUP BY 1
"""

# Balance groups on hand of every branch, every register row once; n: how often the report counts it.
POSITIVE_GROUPS = f"""
intake AS (SELECT l.item_key, count(*) AS n, max(CASE WHEN d.operation = '{P.intake_operation}' THEN d.doc_ts END) AS intake_ts
  FROM intake_lines l LEFT JOIN intake_docs d USING (doc_id) GROUP BY l.item_key),
bal AS (SELECT row_number() OVER () AS g, * FROM (
  SELECT r.branch_id, p.name AS product, r.product_id, p.code, r.item_key, h.name AS storehouse, sum(r.amount) AS amount, sum(r.quantity) AS quantity,
    max(i.intake_ts) AS intake_ts, coalesce(max(i.n), 1) AS n
  FROM stock_register r LEFT JOIN products p ON p.product_id = r.product_id LEFT JOIN storehouses h ON h.storehouse_id = r.storehouse_id
  LEFT JOIN intake i ON i.item_key = r.item_key
  WHERE r.period = TIMESTAMP '{P.period}' AND r.status_id = '{P.status_id}' GROUP BY ALL) WHERE quantity > 0)"""

_USABLE = f"SELECT * FROM ({REPLY_ANSWER_ROWS_SQL}) r WHERE nomenclature_id IS NOT NULL AND sn IS NOT NULL AND supplier_id IS NOT NULL"

# Rows and amounts of the balances, the report and the fact, per branch.
FACT_AMOUNT_RECONCILIATION_SQL = f"""
WITH {POSITIVE_GROUPS},
lines AS (SELECT l.item_key, l.serial, d.* FROM defect_lines l JOIN defect_docs d USING (doc_id)),
newest AS (SELECT l.item_key, l.operation, max(l.doc_ts) AS ts FROM lines l JOIN intake i ON i.item_key = l.item_key AND l.doc_ts > i.intake_ts
  WHERE l.posted GROUP BY ALL),
latest AS (SELECT l.* FROM lines l JOIN newest n ON n.item_key = l.item_key AND n.operation = l.operation AND n.ts = l.doc_ts),
report AS (SELECT row_number() OVER () AS row, b.*, lower(coalesce(o.serial, s.serial)) AS sn FROM bal b
  LEFT JOIN latest o ON o.item_key = b.item_key AND o.operation = '{P.op_operation}'
  LEFT JOIN latest s ON s.item_key = b.item_key AND s.operation = '{P.sog_operation}'),
fact AS (SELECT r.* FROM report r LEFT JOIN ({_USABLE}) a ON a.nomenclature_id = r.product_id AND a.sn = r.sn),
b AS (SELECT branch_id, count(*) AS balances, sum(amount) AS register_amount, sum(amount * n) AS balance_amount FROM bal GROUP BY ALL),
r AS (SELECT branch_id, count(*) AS report_rows, sum(amount * n) AS report_amount FROM report GROUP BY ALL),
f AS (SELECT branch_id, count(*) AS fact_rows, sum(amount * n) AS fact_amount FROM fact GROUP BY ALL)
SELECT branch_id, balances, report_rows, fact_rows, register_amount, balance_amount, report_amount, fact_amount
FROM b JOIN r USING (branch_id) JOIN f USING (branch_id)
"""

# The supplier that most answered items of an unanswered item's batches have.
MISSING_SUPPLIER_SUGGESTIONS_SQL = f"""
WITH {POSITIVE_GROUPS},
known AS (SELECT DISTINCT r.item_key, a.supplier_id FROM ({_USABLE}) a
  JOIN (SELECT DISTINCT item_key, lower(serial) AS serial FROM defect_lines) l ON l.serial = lower(a.sn)
  JOIN stock_register r ON r.item_key = l.item_key AND r.product_id = a.nomenclature_id),
missing AS (SELECT DISTINCT item_key FROM bal WHERE item_key IS NOT NULL AND item_key NOT IN (SELECT item_key FROM known)),
shared AS (SELECT DISTINCT m.item_key, o.batch_id, o.item_key AS other FROM missing m JOIN defect_lines l USING (item_key)
  JOIN defect_lines o ON o.batch_id = l.batch_id),
votes AS (SELECT s.item_key, k.supplier_id, count(*) AS votes FROM shared s JOIN known k ON k.item_key = s.other GROUP BY ALL),
ranked AS (SELECT *, sum(votes) OVER (PARTITION BY item_key) AS all_votes,
  row_number() OVER (PARTITION BY item_key ORDER BY votes DESC, supplier_id) AS place FROM votes)
SELECT m.item_key, v.supplier_id AS supplier_uuid, coalesce(v.votes, 0) AS votes, CAST(coalesce(v.all_votes, 0) AS BIGINT) AS all_votes
FROM missing m LEFT JOIN ranked v ON v.item_key = m.item_key AND v.place = 1
"""
