"""Plain SQL statements of what the JSON document jobs return (DuckDB).

DuckDB's JSON functions validate each body, pick the envelope and unnest the
records; rendering uses ``->>`` for scalars and re-serialized JSON for array
elements.  XML has no SQL counterpart here.
"""

JSON_RECORDS = """
WITH docs AS (
  SELECT doc_id, CAST(body AS JSON) AS j FROM json_payloads WHERE json_valid(body)),
env AS (
  SELECT doc_id, j,
         CASE json_type(j)
           WHEN 'OBJECT' THEN coalesce(
             CASE WHEN json_type(j, '$.pets') = 'ARRAY' THEN 'pets' END,
             CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN 'items' END,
             CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN 'results' END,
             CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN 'data' END,
             CASE WHEN json_type(j, '$.records') = 'ARRAY' THEN 'records' END,
             CASE WHEN json_type(j, '$.rows') = 'ARRAY' THEN 'rows' END,
             'object')
           WHEN 'ARRAY' THEN 'array'
           ELSE 'scalar' END AS envelope
  FROM docs),
recs AS (
  SELECT doc_id, envelope,
         CASE WHEN envelope IN ('object', 'scalar') THEN [j]
              WHEN envelope = 'array' THEN CAST(j AS JSON[])
              ELSE CAST(json_extract(j, '$.' || envelope) AS JSON[]) END AS rs
  FROM env),
records AS (
  SELECT doc_id, CAST(generate_subscripts(rs, 1) AS INTEGER) AS record_order, unnest(rs) AS r FROM recs)
"""


def _scalar(expr: str) -> str:
    """Text of a JSON value the way the flat rows render it."""
    return (f"CASE json_type({expr}) WHEN 'NULL' THEN NULL "
            f"WHEN 'BOOLEAN' THEN CASE WHEN {expr}->>'$' = 'true' THEN 'True' ELSE 'False' END "
            f"WHEN 'OBJECT' THEN CAST({expr} AS VARCHAR) WHEN 'ARRAY' THEN CAST({expr} AS VARCHAR) "
            f"ELSE {expr}->>'$' END")


def _cell(path: str) -> str:
    v = f"json_extract(r, '{path}')"
    joined = (f"array_to_string(list_transform(CAST({v} AS JSON[]), "
              f"lambda e: coalesce({_scalar('e')}, 'None')), ' | ')")
    return (f"CASE json_type({v}) WHEN 'ARRAY' THEN {joined} WHEN 'OBJECT' THEN NULL "
            f"ELSE {_scalar(v)} END")


def _cell_json(path: str) -> str:
    v = f"json_extract(r, '{path}')"
    return (f"CASE json_type({v}) WHEN 'ARRAY' THEN '[' || array_to_string(list_transform(CAST({v} AS JSON[]), "
            f"lambda e: coalesce(CAST(e AS VARCHAR), 'null')), ', ') || ']' END")


JSON_RECORD_COUNTS_SQL = JSON_RECORDS + """
SELECT doc_id, envelope, CAST(len(rs) AS BIGINT) AS records FROM recs"""

JSON_PET_ROWS_SQL = JSON_RECORDS + f"""
SELECT doc_id, record_order,
       {_cell('$.name')} AS name, {_cell('$.species')} AS species, {_cell('$.birthYear')} AS "birthYear",
       {_cell('$.photo')} AS photo, {_cell('$.favFoods')} AS "favFoods", {_cell_json('$.favFoods')} AS "favFoods_json",
       {_cell('$.owner.name')} AS owner_name, {_cell('$.owner.address.city')} AS owner_address_city,
       {_cell('$.owner.address.zip')} AS owner_address_zip,
       CASE WHEN json_type(r) = 'OBJECT' THEN NULL
            WHEN json_type(r) = 'ARRAY' THEN {_cell('$')}
            ELSE {_scalar('r')} END AS value
FROM records"""

JSON_DOCS_INCREMENTAL_SQL = JSON_RECORDS + f"""
SELECT doc_id, record_order,
       {_cell('$.name')} AS name, {_cell('$.species')} AS species, {_cell('$.birthYear')} AS "birthYear",
       {_cell('$.favFoods')} AS "favFoods", {_cell_json('$.favFoods')} AS "favFoods_json"
FROM records"""
