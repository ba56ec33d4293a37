"""Reference SQL (DuckDB dialect) for the catalogue jobs."""

# Accepted catalogue rows with the parsed pound price.
LOADED_CTE = r"""
WITH parsed AS (
  SELECT *, replace(replace(precio_texto, '£', ''), ',', '') AS t FROM catalog_items
), loaded_items AS (
  SELECT identificador, CAST(trim(t) AS DOUBLE) AS valor, categoria, fuente, grupo, fecha_captura
  FROM parsed WHERE regexp_full_match(t, '\s*[0-9]+(\.[0-9]+)?\s*')
)
"""

LOAD_CATALOG_ITEMS = LOADED_CTE + "SELECT * FROM loaded_items"

CATEGORY_SUMMARY = LOADED_CTE + r"""
SELECT categoria, CAST(count(identificador) AS BIGINT) AS cantidad, avg(valor) AS precio_promedio,
       min(valor) AS precio_minimo, max(valor) AS precio_maximo
FROM loaded_items GROUP BY categoria
"""

LAPTOP_BRAND_RANKING = LOADED_CTE + r"""
SELECT split_part(identificador, ' ', 1) AS marca, avg(valor) AS precio_promedio, CAST(count(*) AS BIGINT) AS productos
FROM loaded_items WHERE categoria = 'Laptops' AND valor > 100 GROUP BY marca
"""

CLOTHES_BRAND_RANKING = LOADED_CTE + r"""
SELECT split_part(identificador, ' ', 1) AS marca, avg(valor) AS precio_promedio, CAST(count(*) AS BIGINT) AS productos,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_procesados
FROM loaded_items WHERE categoria = 'Ropa' AND valor > 5 GROUP BY marca
"""

TOP_PRICED_ITEMS = LOADED_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY valor DESC NULLS LAST, identificador ASC NULLS LAST,
                               fecha_captura ASC NULLS LAST, fuente ASC NULLS LAST) AS INTEGER) AS rango,
       identificador, valor, categoria, fuente, fecha_captura
FROM loaded_items
ORDER BY valor DESC NULLS LAST, identificador ASC NULLS LAST, fecha_captura ASC NULLS LAST, fuente ASC NULLS LAST
LIMIT 15
"""
