"""Reference SQL (DuckDB dialect) for the rental record jobs."""

from vitrina.plans.products_sql import round_half_up

RECORD_COLUMNS = ("responsable, fecha_extraccion, titulo, ubicacion, precio, m2, dormitorios, banos, estacionamiento, "
                  "piscina, quincho, terraza, gimnasio, lavanderia, enlace")

SOURCE_COVERAGE = r"""
WITH expected(responsable) AS (
  VALUES ('equipo_avisos'), ('equipo_fichas'), ('equipo_portal_1'), ('equipo_portal_2'), ('equipo_portal_3')
), counts AS (SELECT responsable, count(*) AS filas FROM rental_records GROUP BY responsable)
SELECT e.responsable, CAST(COALESCE(c.filas, 0) AS BIGINT) AS filas, COALESCE(c.filas, 0) = 0 AS vacio
FROM expected e LEFT JOIN counts c USING (responsable)
"""

# One record per link: latest capture, then highest price, then team; priced links only.
CONSOLIDATED_CTE = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY enlace ORDER BY fecha_extraccion DESC, precio DESC, responsable ASC,
                               -- remaining ties: the greatest whole row, column by column
                               titulo DESC NULLS LAST, ubicacion DESC NULLS LAST, m2 DESC NULLS LAST,
                               dormitorios DESC NULLS LAST, banos DESC NULLS LAST, estacionamiento DESC NULLS LAST,
                               piscina DESC NULLS LAST, quincho DESC NULLS LAST, terraza DESC NULLS LAST,
                               gimnasio DESC NULLS LAST, lavanderia DESC NULLS LAST) AS rn
  FROM rental_records
), consolidated AS (
  SELECT responsable, fecha_extraccion, titulo, trim(lower(ubicacion), ' ') AS ubicacion, precio, m2, dormitorios, banos,
         estacionamiento, piscina, quincho, terraza, gimnasio, lavanderia, enlace
  FROM ranked WHERE rn = 1 AND precio > 1000
)
"""

CONSOLIDATE_LISTINGS = CONSOLIDATED_CTE + "SELECT * FROM consolidated"

EXPORT_RENTALS_CSV = CONSOLIDATED_CTE + r"""
SELECT NULLIF(responsable, '') AS responsable, NULLIF(fecha_extraccion, '') AS fecha_extraccion,
       NULLIF(titulo, '') AS titulo, NULLIF(ubicacion, '') AS ubicacion, precio, m2, dormitorios, banos,
       estacionamiento, piscina, quincho, terraza, gimnasio, lavanderia, NULLIF(enlace, '') AS enlace
FROM consolidated
"""

DUPLICATE_LISTING_CONFLICTS = r"""
WITH per_link AS (
  SELECT enlace, count(*) AS copias, count(DISTINCT responsable) AS equipos, min(precio) AS precio_min,
         max(precio) AS precio_max, bool_or(precio = 0.0) AS con_cero
  FROM rental_records GROUP BY enlace
), versions AS (
  SELECT enlace, count(*) AS versiones FROM (SELECT DISTINCT * FROM rental_records) GROUP BY enlace
)
SELECT enlace, CAST(copias AS BIGINT) AS copias, CAST(equipos AS BIGINT) AS equipos, precio_min, precio_max, con_cero,
       CAST(versiones AS BIGINT) AS versiones
FROM per_link JOIN versions USING (enlace)
WHERE copias >= 2 AND versiones > 1
"""

AMENITY_IMPACT_CONSOLIDATED = CONSOLIDATED_CTE + r"""
, c AS (
  SELECT CASE WHEN contains(ubicacion, 'la serena') THEN 'La Serena'
              WHEN contains(ubicacion, 'coquimbo') THEN 'Coquimbo' ELSE 'Otras zonas' END AS ciudad,
         precio, piscina, quincho, terraza, gimnasio, lavanderia
  FROM consolidated
), long AS (
  SELECT ciudad, precio, amenidad, valor
  FROM c UNPIVOT (valor FOR amenidad IN (piscina, quincho, terraza, gimnasio, lavanderia))
)
SELECT ciudad, amenidad, CAST(valor AS BIGINT) AS valor, CAST(count(*) AS BIGINT) AS cantidad, avg(precio) AS precio_prom
FROM long GROUP BY ciudad, amenidad, valor
UNION ALL
SELECT 'Todas', amenidad, CAST(valor AS BIGINT), CAST(count(*) AS BIGINT), avg(precio)
FROM long GROUP BY amenidad, valor
"""

RENTAL_PRICE_REPORT = r"""
WITH band AS (
  SELECT CASE WHEN contains(ubicacion, 'La Serena') THEN 'La Serena'
              WHEN contains(ubicacion, 'Coquimbo') THEN 'Coquimbo' ELSE 'Otras zonas' END AS ciudad,
         dormitorios, banos, estacionamiento, precio
  FROM rental_records WHERE precio BETWEEN 150000 AND 1500000
), reports AS (
  SELECT 'dormitorios' AS reporte, NULL AS ciudad, dormitorios, NULL::BIGINT AS banos, NULL::BIGINT AS estacionamiento,
         count(*) AS cantidad, avg(precio) AS precio_prom FROM band GROUP BY dormitorios
  UNION ALL SELECT 'banos', NULL, NULL, banos, NULL, count(*), avg(precio) FROM band GROUP BY banos
  UNION ALL SELECT 'estacionamiento', NULL, NULL, NULL, estacionamiento, count(*), avg(precio) FROM band GROUP BY estacionamiento
  UNION ALL SELECT 'ciudad', ciudad, NULL, NULL, NULL, count(*), avg(precio) FROM band GROUP BY ciudad
  UNION ALL SELECT 'ciudad+dormitorios', ciudad, dormitorios, NULL, NULL, count(*), avg(precio) FROM band GROUP BY ciudad, dormitorios
  UNION ALL SELECT 'ciudad+banos', ciudad, NULL, banos, NULL, count(*), avg(precio) FROM band GROUP BY ciudad, banos
  UNION ALL SELECT 'ciudad+estacionamiento', ciudad, NULL, NULL, estacionamiento, count(*), avg(precio)
            FROM band GROUP BY ciudad, estacionamiento
)
SELECT reporte, ciudad, dormitorios, banos, estacionamiento, CAST(cantidad AS BIGINT) AS cantidad, precio_prom,
       '$' || format('{:,}', CAST(""" + round_half_up("precio_prom", 0) + r""" AS BIGINT)) AS precio_promedio
FROM reports
"""
