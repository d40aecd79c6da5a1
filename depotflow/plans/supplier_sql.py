"""Reference SQL (DuckDB dialect) for supplier replies, answers and the fact.

Replies count as answered when the status is 2xx and the body is a
complete JSON array; the fact joins usable answers to the report on the
exact serial and product.
"""

from __future__ import annotations

from depotflow.params import DEFAULT_REPORT as P


_VALID = ("(http_status BETWEEN 200 AND 299 AND coalesce(CASE WHEN json_valid(body) "
          "THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' END, false))")
_SAFE_BODY = f"CASE WHEN {_VALID} THEN body ELSE '[]' END"

# One row per element of each valid successful reply.
_ELEMENTS = f"""
SELECT reply_id, CAST(i AS INTEGER) AS element_index, json_extract(body, '$[' || i || ']') AS e
FROM (SELECT reply_id, {_SAFE_BODY} AS body, unnest(range(CAST(json_array_length({_SAFE_BODY}) AS BIGINT))) AS i
      FROM supplier_replies) x
"""

# Answer rows of the recorded replies, fields exactly as sent.
REPLY_ANSWER_ROWS_SQL = f"""
SELECT reply_id, json_extract_string(e, '$.NomenclatureID') AS nomenclature_id,
       json_extract_string(e, '$.SN') AS sn, json_extract_string(e, '$.SupplierID') AS supplier_id
FROM ({_ELEMENTS}) a
"""

# Replies and elements that give no usable answer, with the reason.
UNUSABLE_REPLIES_SQL = f"""
SELECT reply_id, CAST(NULL AS INTEGER) AS element_index, CAST(NULL AS VARCHAR) AS field,
       CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_status'
            WHEN body IS NULL OR body = '' THEN 'empty'
            ELSE 'bad_json' END AS reason
FROM supplier_replies WHERE NOT {_VALID}
UNION ALL
SELECT reply_id, element_index, f.field, 'missing_field'
FROM ({_ELEMENTS}) a, (VALUES ('NomenclatureID'), ('SN'), ('SupplierID')) f(field)
WHERE json_extract_string(e, '$.' || f.field) IS NULL
"""

_USABLE = f"""
SELECT nomenclature_id, sn, supplier_id FROM ({REPLY_ANSWER_ROWS_SQL}) r
WHERE nomenclature_id IS NOT NULL AND sn IS NOT NULL AND supplier_id IS NOT NULL
"""


_GUID_RE = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Defective stock on hand per supplier: every register row once, each balance group under every supplier its serials were answered with.
SUPPLIER_RETURN_CLAIMS_SQL = f"""
WITH intake AS (SELECT l.item_key, max(d.doc_ts) AS intake_ts FROM intake_lines l JOIN intake_docs d USING (doc_id)
  WHERE d.operation = '{P.intake_operation}' GROUP BY l.item_key),
bal AS (SELECT row_number() OVER () AS g, * FROM (
  SELECT r.branch_id, p.name AS product, r.product_id, p.code, r.item_key, h.name AS storehouse, sum(r.amount) AS amount, sum(r.quantity) AS quantity,
    max(i.intake_ts) AS intake_ts
  FROM stock_register r LEFT JOIN products p ON p.product_id = r.product_id LEFT JOIN storehouses h ON h.storehouse_id = r.storehouse_id
  LEFT JOIN intake i ON i.item_key = r.item_key
  WHERE r.period = TIMESTAMP '{P.period}' AND r.status_id = '{P.status_id}' GROUP BY ALL) WHERE quantity > 0),
lines AS (SELECT l.item_key, l.serial, d.* FROM defect_lines l JOIN defect_docs d USING (doc_id)),
newest AS (SELECT l.item_key, l.operation, max(l.doc_ts) AS ts FROM lines l JOIN intake i ON i.item_key = l.item_key AND l.doc_ts > i.intake_ts
  WHERE l.posted GROUP BY ALL),
latest AS (SELECT l.* FROM lines l JOIN newest n ON n.item_key = l.item_key AND n.operation = l.operation AND n.ts = l.doc_ts),
named AS (SELECT DISTINCT b.g, a.supplier_id FROM bal b
  LEFT JOIN latest o ON o.item_key = b.item_key AND o.operation = '{P.op_operation}'
  LEFT JOIN latest s ON s.item_key = b.item_key AND s.operation = '{P.sog_operation}'
  JOIN ({_USABLE}) a ON a.nomenclature_id = b.product_id AND a.sn = lower(coalesce(o.serial, s.serial)))
SELECT n.supplier_id AS supplier_uuid, count(*) AS balances, count(*) FILTER (k.n > 1) AS disputed_balances,
  CAST(sum(b.quantity) AS DECIMAL(38,3)) AS quantity, CAST(sum(b.amount) AS DECIMAL(38,2)) AS amount, min(b.intake_ts) AS oldest_intake
FROM bal b LEFT JOIN named n USING (g) LEFT JOIN (SELECT g, count(*) AS n FROM named GROUP BY g) k USING (g) GROUP BY n.supplier_id
"""
