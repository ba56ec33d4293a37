"""Reference SQL (DuckDB) of the listing reports."""

from vitrina.plans.rentals_sql import CONSOLIDATED_CTE

LISTING_PRICE_CHANGES = r"""
WITH captures AS (
  SELECT enlace, fecha_extraccion, max(precio) AS precio FROM rental_records WHERE precio > 1000 GROUP BY ALL
), pairs AS (
  SELECT *, lag(precio) OVER (PARTITION BY enlace ORDER BY fecha_extraccion) AS precio_anterior FROM captures
)
SELECT enlace, fecha_extraccion, precio_anterior, precio, precio / precio_anterior - 1 AS cambio
FROM pairs WHERE precio <> precio_anterior
"""

LISTING_VALUE_CHECK = CONSOLIDATED_CTE + r"""
, c AS (
  SELECT enlace, CASE WHEN contains(ubicacion, 'la serena') THEN 'La Serena'
                      WHEN contains(ubicacion, 'coquimbo') THEN 'Coquimbo' ELSE 'Otras zonas' END AS ciudad, dormitorios, precio
  FROM consolidated WHERE precio BETWEEN 150000 AND 1500000 AND dormitorios > 0
), m AS (
  SELECT ciudad, dormitorios, count(*) AS comparables, median(precio) AS mediana FROM c GROUP BY ALL
)
SELECT enlace, ciudad, dormitorios, precio, comparables, mediana, precio / mediana - 1 AS desvio
FROM c JOIN m USING (ciudad, dormitorios)
"""

ATTRIBUTE_RENT_REPORT = r"""
WITH texts AS (
  SELECT trim(regexp_replace(precio_crudo, '[$.,\n]', '', 'g')) AS t, atributos FROM rental_cards
  WHERE portal_id IN (3, 4, 5) AND regexp_matches(titulo, '\S') AND regexp_matches(precio_crudo, '\S')
), priced AS (
  SELECT CAST(t AS DOUBLE) AS valor,
         coalesce(TRY_CAST(nullif(regexp_extract(atributos, '(\d+)\s*dorm', 1), '') AS BIGINT), 0) AS dormitorios,
         coalesce(TRY_CAST(nullif(regexp_extract(atributos, '(\d+)\s*baño', 1), '') AS BIGINT), 0) AS banos
  FROM texts WHERE regexp_full_match(t, '[0-9]+')
), long AS (
  SELECT reporte, numero, valor FROM priced UNPIVOT (numero FOR reporte IN (dormitorios, banos)) WHERE valor > 10000
)
SELECT reporte, numero, count(*) AS cantidad_propiedades, avg(valor) AS precio_prom,
       '$' || format('{:,}', CAST(floor(avg(valor) + 0.5) AS BIGINT)) AS precio_promedio
FROM long GROUP BY reporte, numero
"""
