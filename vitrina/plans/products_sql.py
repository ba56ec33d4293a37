"""Reference SQL (DuckDB dialect) for the product jobs, over the raw tables as views.

Each constant states in plain SQL what one product job returns; the tests
run both and compare. Shared cleaning steps are common table expressions.
Rounding is half up on the shortest decimal form of the value, which is what
Spark's ``round`` does; DuckDB's own ``round`` on a double works on the binary
value instead (34.245 would become 34.24).
"""


def round_half_up(expr: str, places: int) -> str:
    """SQL rounding ``expr`` half up on its shortest decimal form."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"


# Rows that pass the key filter, with the clean product columns.
CLEAN_CTE = r"""
WITH clean_base AS (
  SELECT sku_id, tienda, marca, formato_raw,
    replace(regexp_replace(precio_raw, '[^0-9.,]', '', 'g'), ',', '.') AS p_txt,
    rating, opiniones, fecha_captura, cargado_en,
    CASE WHEN regexp_matches(formato_raw, '(?i)Hypoallergenic') THEN 'Hypoallergenic'
         WHEN regexp_matches(formato_raw, '(?i)Gastrointestinal|Gastroenteric|Biome') THEN 'Digestive'
         WHEN regexp_matches(formato_raw, '(?i)Metabolic|Weight|Obesity') THEN 'Weight management'
         WHEN regexp_matches(formato_raw, '(?i)Atopic|Sensitives') THEN 'Dermatological'
         WHEN regexp_matches(formato_raw, '(?i)Struvite|Urinary') THEN 'Urinary'
         WHEN regexp_matches(formato_raw, '(?i)Mobility|j/d') THEN 'Joint Care'
         ELSE 'General Care' END AS especialidad
  FROM product_captures
  WHERE sku_id IS NOT NULL AND sku_id NOT IN ('', 'Sin ID', 'Sin nombre')
), clean_products AS (
  SELECT sku_id, tienda, marca, formato_raw,
    CASE WHEN regexp_full_match(p_txt, '[0-9]+(\.[0-9]+)?') THEN CAST(p_txt AS DOUBLE) END AS precio_raw,
    CASE WHEN regexp_full_match(rating, '[0-9]+(\.[0-9]+)?') THEN CAST(rating AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(opiniones, '[0-9]+') THEN TRY_CAST(opiniones AS INTEGER) END AS opiniones,
    CAST(NULLIF(replace(regexp_extract(formato_raw, '(\d+[.,]\d+)', 1), ',', '.'), '') AS DOUBLE) AS precio_kg,
    especialidad,
    marca || '_' || especialidad || '_' || sku_id AS id_registro_unico
  FROM clean_base
)
"""

CLEAN_PRODUCTS = CLEAN_CTE + "SELECT * FROM clean_products"

ROW_FUNNEL = r"""
WITH k AS (
  SELECT precio_raw, COALESCE(sku_id IS NOT NULL AND sku_id NOT IN ('', 'Sin ID', 'Sin nombre'), false) AS ok
  FROM product_captures
)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS con_sku,
       CAST(count(*) FILTER (WHERE ok AND precio_raw IS NOT NULL AND precio_raw <> '0.0') AS BIGINT) AS con_precio,
       count(*) = 0 AS vacia
FROM k
"""

COUNT_BY_SHOP = "SELECT tienda, CAST(count(*) AS BIGINT) AS filas FROM product_captures GROUP BY tienda"

PARSE_RATING = r"""
WITH r AS (
  SELECT rating, CASE WHEN rating IS NULL OR trim(rating) = '' THEN '0' ELSE rating END AS r
  FROM product_captures
), t AS (
  SELECT rating, r, replace(split_part(r, ' ', 1), ',', '.') AS tok FROM r
)
SELECT rating,
       CASE WHEN regexp_full_match(tok, '[0-9]+(\.[0-9]*)?|\.[0-9]+') THEN CAST(tok AS DOUBLE) END AS rating_token,
       regexp_extract(r, '(\d+[.,]?\d*)', 1) AS rating_numero,
       CAST(count(*) AS BIGINT) AS filas
FROM t GROUP BY rating, r, tok
"""

LIST_PRICE_OUTLIERS = CLEAN_CTE + "SELECT * FROM clean_products WHERE precio_kg < 1.0 OR precio_kg > 50.0"

MISSING_PROFILE = CLEAN_CTE + r"""
SELECT CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) AS sku_id,
       CAST(count(*) FILTER (WHERE tienda IS NULL) AS BIGINT) AS tienda,
       CAST(count(*) FILTER (WHERE marca IS NULL) AS BIGINT) AS marca,
       CAST(count(*) FILTER (WHERE formato_raw IS NULL) AS BIGINT) AS formato_raw,
       CAST(count(*) FILTER (WHERE precio_raw IS NULL OR isnan(precio_raw)) AS BIGINT) AS precio_raw,
       CAST(count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS BIGINT) AS rating,
       CAST(count(*) FILTER (WHERE opiniones IS NULL) AS BIGINT) AS opiniones,
       CAST(count(*) FILTER (WHERE precio_kg IS NULL OR isnan(precio_kg)) AS BIGINT) AS precio_kg,
       CAST(count(*) FILTER (WHERE especialidad IS NULL) AS BIGINT) AS especialidad,
       CAST(count(*) FILTER (WHERE id_registro_unico IS NULL) AS BIGINT) AS id_registro_unico
FROM clean_products
"""

DESCRIBE_NUMERIC = CLEAN_CTE + r"""
SELECT * FROM (
  SELECT 'precio_raw' AS columna, CAST(count(precio_raw) AS BIGINT) AS n, avg(precio_raw) AS media,
         stddev_samp(precio_raw) AS desviacion, min(precio_raw) AS minimo, max(precio_raw) AS maximo FROM clean_products
  UNION ALL
  SELECT 'rating', CAST(count(rating) AS BIGINT), avg(rating), stddev_samp(rating), min(rating), max(rating) FROM clean_products
  UNION ALL
  SELECT 'opiniones', CAST(count(opiniones) AS BIGINT), avg(opiniones::DOUBLE), stddev_samp(opiniones::DOUBLE),
         min(opiniones)::DOUBLE, max(opiniones)::DOUBLE FROM clean_products
  UNION ALL
  SELECT 'precio_kg', CAST(count(precio_kg) AS BIGINT), avg(precio_kg), stddev_samp(precio_kg), min(precio_kg), max(precio_kg)
  FROM clean_products
)
"""

BRAND_PROFILE = CLEAN_CTE + f"""
SELECT marca, CAST(count(*) AS BIGINT) AS n_productos,
       {round_half_up("avg(precio_kg)", 2)} AS avg_precio_kg,
       {round_half_up("stddev_samp(precio_kg)", 2)} AS desviacion_precio,
       {round_half_up("avg(rating)", 1)} AS avg_rating
FROM clean_products GROUP BY marca
"""

BRAND_AVERAGE_SQL = CLEAN_CTE + f"""
SELECT marca, {round_half_up("avg(precio_kg)", 2)} AS avg_precio_kg FROM clean_products GROUP BY marca
"""

BRAND_SPECIALTY_SQL = CLEAN_CTE + f"""
SELECT marca, especialidad, {round_half_up("avg(precio_kg)", 2)} AS avg_kg, CAST(count(*) AS BIGINT) AS cantidad_productos
FROM clean_products GROUP BY marca, especialidad
"""

DUPLICATE_SUMMARY = CLEAN_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM clean_products)) AS BIGINT) AS unicos,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_products)) AS BIGINT) AS duplicados
FROM clean_products
"""

CATEGORY_CODES = CLEAN_CTE + r"""
, labels AS (
  SELECT 'marca' AS columna, marca AS etiqueta, count(*) AS filas FROM clean_products GROUP BY marca
  UNION ALL
  SELECT 'especialidad', especialidad, count(*) FROM clean_products GROUP BY especialidad
)
SELECT columna, etiqueta,
       CAST(CASE WHEN etiqueta IS NULL
                 THEN count(etiqueta) OVER (PARTITION BY columna)
                 ELSE row_number() OVER (PARTITION BY columna, etiqueta IS NULL ORDER BY filas DESC, etiqueta) - 1
            END AS INTEGER) AS codigo,
       CAST(filas AS BIGINT) AS filas
FROM labels
"""

FEATURE_HISTOGRAMS = CLEAN_CTE + r"""
, vals AS (
  SELECT 'precio_kg' AS columna, precio_kg AS v FROM clean_products WHERE precio_kg IS NOT NULL AND NOT isnan(precio_kg)
  UNION ALL SELECT 'rating', rating FROM clean_products WHERE rating IS NOT NULL AND NOT isnan(rating)
  UNION ALL SELECT 'opiniones', opiniones::DOUBLE FROM clean_products WHERE opiniones IS NOT NULL
), st AS (
  SELECT columna, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w FROM vals GROUP BY columna
), b0 AS (
  SELECT v.columna, v.v, st.lo, st.w,
         CASE WHEN st.w = 0 THEN 0 ELSE CAST(floor((v.v - st.lo) / st.w) AS INTEGER) END AS b
  FROM vals v JOIN st USING (columna)
), b1 AS (
  SELECT columna, greatest(0, least(29,
           CASE WHEN v < lo + b * w THEN b - 1 WHEN v >= lo + (b + 1) * w THEN b + 1 ELSE b END)) AS bin
  FROM b0
), counts AS (SELECT columna, bin, count(*) AS filas FROM b1 GROUP BY columna, bin),
grid AS (SELECT columna, lo, w, CAST(g.bin AS INTEGER) AS bin FROM st, range(30) AS g(bin))
SELECT grid.columna, grid.bin, lo + bin * w AS desde, lo + (bin + 1) * w AS hasta,
       CAST(COALESCE(counts.filas, 0) AS BIGINT) AS filas
FROM grid LEFT JOIN counts USING (columna, bin)
"""

DENSITY_CURVE = CLEAN_CTE + r"""
, vals AS (SELECT precio_kg AS v FROM clean_products WHERE precio_kg IS NOT NULL AND NOT isnan(precio_kg)),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM vals),
bw AS (SELECT n, lo, hi, s * pow(n, -0.2) AS h FROM st WHERE n >= 2),
grid AS (
  SELECT CAST(j AS INTEGER) AS j, n, lo, hi, h,
         (lo - 3 * h) + j * (((hi + 3 * h) - (lo - 3 * h)) / 199) AS x
  FROM bw, range(200) AS g(j)
)
SELECT j, x, sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (n * h * sqrt(2 * pi())) AS densidad,
       sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS conteo
FROM grid, vals GROUP BY j, x, n, h, lo, hi
"""

APPROX_DISTINCT_SKUS_EXACT = r"""
SELECT tienda, substr(fecha_captura, 1, 7) AS mes, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(DISTINCT sku_id) AS BIGINT) AS skus
FROM product_captures
WHERE sku_id IS NOT NULL AND sku_id NOT IN ('', 'Sin ID', 'Sin nombre')
GROUP BY tienda, mes
"""

# Latest capture per (SKU, shop), priced, with EUR price, pack weight and price per kilo.
NORMALIZE_CTE = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id, tienda
                               ORDER BY cargado_en DESC NULLS LAST, fecha_captura DESC NULLS LAST,
                                        precio_raw ASC NULLS LAST,
                                        -- remaining ties: the greatest whole row, column by column
                                        marca DESC NULLS LAST, formato_raw DESC NULLS LAST, rating DESC NULLS LAST,
                                        opiniones DESC NULLS LAST, moneda DESC NULLS LAST, grupo DESC NULLS LAST) AS rn
  FROM product_captures WHERE sku_id IS NOT NULL
), kept AS (
  SELECT * FROM ranked WHERE rn = 1 AND precio_raw IS NOT NULL AND precio_raw <> '0.0'
), base AS (
  SELECT sku_id AS sku_original, tienda, formato_raw AS sku_id, marca, formato_raw, precio_raw, moneda,
         CASE WHEN regexp_full_match(precio_raw, '[0-9]+(\.[0-9]+)?') THEN CAST(precio_raw AS DOUBLE) END AS precio_num,
         NULLIF(regexp_extract(formato_raw, '(\d+[.,]?\d*)\s*([kK][gG]|[gG]|[gG][rR])', 1), '') AS g_txt,
         contains(formato_raw, 'g') AND NOT contains(formato_raw, 'kg') AS grams
  FROM kept
), normalized AS (
  SELECT sku_original, tienda, sku_id, marca, formato_raw, precio_raw, moneda, precio_num,
         CASE WHEN moneda = 'CLP' THEN precio_num / 980.0 ELSE precio_num END AS precio_eur,
         CASE WHEN grams THEN CAST(replace(g_txt, ',', '.') AS DOUBLE) / 1000.0
              ELSE CAST(replace(g_txt, ',', '.') AS DOUBLE) END AS peso_kg
  FROM base
), normalized_products AS (
  SELECT *, CASE WHEN peso_kg <> 0 THEN precio_eur / peso_kg END AS precio_por_kilo FROM normalized
)
"""

NORMALIZE_PRODUCTS = NORMALIZE_CTE + "SELECT * FROM normalized_products"

UNIT_PRICE_BY_BRAND = NORMALIZE_CTE + r"""
SELECT marca, CAST(count(*) AS BIGINT) AS filas, avg(precio_por_kilo) AS avg_precio_por_kilo
FROM normalized_products GROUP BY marca
"""

SAMPLE_PRODUCTS = NORMALIZE_CTE + r"""
SELECT sku_original, tienda, precio_eur FROM normalized_products
WHERE ('0x' || substr(md5('42|' || COALESCE(sku_original, '') || '|' || COALESCE(tienda, '')), 1, 8))::UBIGINT
      < 0.5 * 4294967296
"""

SPLIT_PRODUCTS = NORMALIZE_CTE + r"""
, sided AS (
  SELECT sku_original, tienda,
         CASE WHEN ('0x' || substr(md5('42|' || COALESCE(sku_original, '') || '|' || COALESCE(tienda, '')), 1, 8))::UBIGINT
                   < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS lado
  FROM normalized_products
)
SELECT sku_original, tienda, lado, CAST(count(*) OVER (PARTITION BY lado) AS BIGINT) AS n_lado FROM sided
"""

SHOP_PRICE_BOX_STATS = NORMALIZE_CTE + r"""
, v AS (SELECT tienda, precio_eur AS v FROM normalized_products WHERE precio_eur IS NOT NULL),
q AS (
  SELECT tienda, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS mediana,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY tienda
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.tienda, CAST(f.n AS BIGINT) AS n, q1, mediana, q3,
       min(v.v) FILTER (WHERE v.v >= lo_f) AS bigote_inf,
       max(v.v) FILTER (WHERE v.v <= hi_f) AS bigote_sup,
       CAST(count(*) FILTER (WHERE v.v < lo_f OR v.v > hi_f) AS BIGINT) AS atipicos
FROM f JOIN v USING (tienda)
GROUP BY f.tienda, f.n, q1, mediana, q3
"""
