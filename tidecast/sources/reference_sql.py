"""Reference SQL of the ingestion jobs, in DuckDB's dialect.

They state what the response and upload parsers return over the landed
``api_responses`` and ``history_uploads`` tables; the tests compare the
Spark jobs with them.
"""

MEASURE_CASE = """CASE
    WHEN list_contains(keys, 'sales_qty') THEN 'sales_qty'
    WHEN list_contains(keys, 'sales_quantity') THEN 'sales_quantity'
    WHEN list_contains(keys, 'quantity') THEN 'quantity'
    WHEN list_contains(keys, 'sales_count') THEN 'sales_count'
    WHEN list_contains(keys, 'sales') THEN 'sales'
    WHEN list_contains(keys, 'qty') THEN 'qty'
    WHEN list_contains(keys, 'gmv') THEN 'gmv'
    WHEN list_contains(keys, 'sales_amount') THEN 'sales_amount'
  END"""


def _elements(endpoint: str) -> str:
    """Accepted responses of one endpoint exploded to (response, position, record)."""
    return f"""
WITH r AS (
  SELECT DISTINCT response_id, scenario_name, http_status, body FROM api_responses WHERE endpoint = '{endpoint}'
), ok AS (
  SELECT * FROM r WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), idx AS (
  SELECT response_id, scenario_name, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM ok
), el AS (
  SELECT response_id, scenario_name, CAST(i AS INTEGER) AS record_pos, json_extract(body, '$[' || i || ']') AS rec FROM idx
)
"""


def _day(expr: str) -> str:
    return f"CAST(TRY_CAST(trim({expr}) AS TIMESTAMP) AS DATE)"


INGEST_SALES_RESPONSES = _elements("sales/daily") + f"""
, keyed AS (
  SELECT response_id, {MEASURE_CASE} AS measure
  FROM (SELECT response_id, flatten(list(json_keys(rec))) AS keys FROM el GROUP BY response_id)
), typed AS (
  SELECT el.response_id, el.scenario_name, el.record_pos,
    json_extract_string(rec, '$.option_id') AS option_id,
    {_day("json_extract_string(rec, '$.date')")} AS date,
    coalesce(TRY_CAST(trim(json_extract_string(rec, '$.' || keyed.measure)) AS DOUBLE), 0.0) AS target
  FROM el JOIN keyed ON keyed.response_id = el.response_id
  WHERE keyed.measure IS NOT NULL
)
SELECT * FROM typed WHERE option_id IS NOT NULL AND date IS NOT NULL
"""

INGEST_OPTION_RESPONSES = _elements("dim/options") + """
SELECT response_id, scenario_name, record_pos,
  json_extract_string(rec, '$.option_id') AS option_id,
  json_extract_string(rec, '$.item_id') AS item_id,
  TRY_CAST(trim(json_extract_string(rec, '$.label_price')) AS DOUBLE) AS label_price
FROM el WHERE json_extract_string(rec, '$.option_id') IS NOT NULL
"""

INGEST_ITEM_RESPONSES = _elements("dim/items") + """
SELECT response_id, scenario_name, record_pos,
  json_extract_string(rec, '$.item_id') AS item_id,
  json_extract_string(rec, '$.cate1_id') AS cate1_id,
  json_extract_string(rec, '$.cate2_id') AS cate2_id
FROM el WHERE json_extract_string(rec, '$.item_id') IS NOT NULL
"""

INGEST_EVENT_RESPONSES = _elements("dim/events") + f"""
SELECT response_id, scenario_name, record_pos,
  {_day("json_extract_string(rec, '$.date')")} AS date,
  json_extract_string(rec, '$.name') AS name,
  json_extract_string(rec, '$.type') AS type
FROM el WHERE {_day("json_extract_string(rec, '$.date')")} IS NOT NULL
"""

INGEST_TEMPLATE_RESPONSES = _elements("submission/template") + """
SELECT response_id, scenario_name, record_pos AS position,
  json_extract_string(rec, '$.option_id') AS option_id,
  CAST(CASE WHEN json_type(rec, '$.forecast') = 'ARRAY' THEN json_array_length(rec, '$.forecast') END AS INTEGER) AS n_values
FROM el
"""

PARSE_HISTORY_UPLOADS = f"""
WITH h AS (
  SELECT upload_id, list_transform(string_split(line, ','), lambda x: trim(x)) AS keys FROM history_uploads WHERE line_no = 0
), hp AS (
  SELECT upload_id, keys,
    nullif(list_position(keys, 'option_id'), 0) AS op,
    nullif(list_position(keys, 'date'), 0) AS dp,
    {MEASURE_CASE} AS measure
  FROM h
), hm AS (
  SELECT upload_id, op, dp, list_position(keys, measure) AS mp FROM hp
  WHERE op IS NOT NULL AND dp IS NOT NULL AND measure IS NOT NULL
), lines AS (
  SELECT l.upload_id, l.line_no, string_split(l.line, ',') AS f, hm.op, hm.dp, hm.mp
  FROM history_uploads l JOIN hm ON hm.upload_id = l.upload_id WHERE l.line_no > 0
), parsed AS (
  SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, f[op] AS option_id,
    {_day("f[dp]")} AS date,
    coalesce(TRY_CAST(trim(f[mp]) AS DOUBLE), 0.0) AS target
  FROM lines
)
SELECT * FROM parsed WHERE upload_id NOT IN (SELECT upload_id FROM parsed WHERE date IS NULL)
"""
