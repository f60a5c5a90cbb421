"""Plain SQL statements of what the food-price jobs return (DuckDB, raw rows)."""

KEYED_FOOD_PRICES_SQL = """
WITH data AS (
  SELECT * FROM food_price_rows WHERE NOT coalesce(starts_with(countryiso3, '#'), false)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY countryiso3, date, commodity_id
    ORDER BY source_file DESC NULLS LAST, admin1 DESC NULLS LAST, admin2 DESC NULLS LAST,
             market DESC NULLS LAST, market_id DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, category DESC NULLS LAST, commodity DESC NULLS LAST,
             unit DESC NULLS LAST, priceflag DESC NULLS LAST, pricetype DESC NULLS LAST,
             currency DESC NULLS LAST, price DESC NULLS LAST, usdprice DESC NULLS LAST) AS rn
  FROM data)
SELECT countryiso3, date, admin1, admin2, market, market_id, latitude, longitude, category, commodity,
       commodity_id, unit, priceflag, pricetype, currency, price, usdprice
FROM ranked WHERE rn = 1
"""

FOOD_PRICES_KEYED_IMPORT_SQL = KEYED_FOOD_PRICES_SQL
FOOD_PRICES_EXPORT_PARQUET_SQL = KEYED_FOOD_PRICES_SQL

FOOD_PRICE_KEY_CONFLICTS_SQL = """
SELECT countryiso3, date, commodity_id, count(*) AS rows, count(DISTINCT market_id) AS markets,
       count(DISTINCT source_file) AS files
FROM food_price_rows WHERE NOT coalesce(starts_with(countryiso3, '#'), false)
GROUP BY countryiso3, date, commodity_id HAVING count(*) >= 2
"""

PRICE = r"""CASE WHEN regexp_matches(trim(price, E' \t\n\x0b\x0c\r'), '^[+-]?[0-9]+(\.[0-9]+)?$')
     THEN CAST(trim(price, E' \t\n\x0b\x0c\r') AS DOUBLE) END"""

FOOD_PRICE_MONTHLY_SERIES_SQL = "WITH keyed AS (" + KEYED_FOOD_PRICES_SQL + f"""),
priced AS (SELECT * REPLACE ({PRICE} AS price) FROM keyed)
SELECT countryiso3, commodity_id, commodity, unit, pricetype, currency, substr(date, 1, 7) AS month,
       count(*) AS rows, count(price) AS priced_rows, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM priced GROUP BY ALL
"""

FOOD_PRICE_MARKET_GAPS_SQL = f"""
WITH priced AS (
  SELECT * REPLACE ({PRICE} AS price) FROM food_price_rows
  WHERE NOT coalesce(starts_with(countryiso3, '#'), false) AND market_id IS NOT NULL
    AND regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST(date AS DATE) IS NOT NULL),
latest AS (
  SELECT * FROM priced WHERE price IS NOT NULL
  QUALIFY source_file = max(source_file) OVER (PARTITION BY countryiso3, commodity, unit, pricetype, currency, date, market_id)),
markets AS (
  SELECT countryiso3, commodity, unit, pricetype, currency, date, market_id, avg(price) AS price FROM latest GROUP BY ALL)
SELECT countryiso3, commodity, unit, pricetype, currency, date, count(*) AS markets,
       first(market_id ORDER BY price, market_id) AS cheapest_market, min(price) AS lowest_price,
       first(market_id ORDER BY price DESC, market_id) AS dearest_market, max(price) AS highest_price,
       CASE WHEN min(price) <> 0 THEN max(price) / min(price) END AS ratio
FROM markets GROUP BY ALL HAVING count(*) >= 2
"""
