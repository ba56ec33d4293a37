"""Reference SQL (DuckDB dialect) for the card, spec-row and source jobs."""

# Java's Unicode white space (what Spark's (?U)\s matches), as an RE2 class.
UNICODE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CANONICAL_LINKS = r"""
SELECT card_id, enlace, split_part(split_part(enlace, '#', 1), '?', 1) AS enlace_canonico
FROM rental_cards WHERE enlace IS NOT NULL
"""

REQUIRE_FIELDS = r"""
SELECT * FROM rental_cards
WHERE length(regexp_replace(titulo, '""" + UNICODE_SPACE + r"""', '', 'g')) > 0
  AND length(regexp_replace(precio_crudo, '""" + UNICODE_SPACE + r"""', '', 'g')) > 0
"""

RENTAL_PRICE_PARSING = r"""
WITH t AS (
  SELECT card_id, precio_crudo,
         trim(replace(replace(replace(replace(replace(precio_crudo, '$', ''), '.', ''), ',', ''), chr(10), ''), '/mes', '')) AS s,
         regexp_replace(precio_crudo, '[^0-9]', '', 'g') AS d
  FROM rental_cards
)
SELECT card_id, precio_crudo,
       CASE WHEN regexp_full_match(s, '[0-9]+') THEN CAST(s AS DOUBLE) ELSE 0.0 END AS precio_estricto,
       CASE WHEN d <> '' THEN CAST(d AS DOUBLE) ELSE 0.0 END AS precio_digitos
FROM t
"""

MISREAD_CARD_PRICES = r"""
WITH cut AS (
  SELECT card_id, portal_id, precio_crudo, regexp_replace(precio_crudo, '[^0-9]', '', 'g') AS d,
         regexp_extract(precio_crudo, '^[^0-9]*[0-9][0-9.,]*', 0) AS amount
  FROM rental_cards
), bare AS (
  SELECT *, trim(replace(regexp_replace(precio_crudo, '[$.,\n]', '', 'g'), '/mes', '')) AS s,
         trim(replace(regexp_replace(amount, '[$.,\n]', '', 'g'), '/mes', '')) AS a
  FROM cut
), prices AS (
  SELECT card_id, portal_id, precio_crudo,
         CASE WHEN regexp_full_match(s, '[0-9]+') THEN CAST(s AS DOUBLE) ELSE 0.0 END AS precio_estricto,
         CASE WHEN d <> '' THEN CAST(d AS DOUBLE) ELSE 0.0 END AS precio_digitos,
         CASE WHEN regexp_full_match(a, '[0-9]+') THEN CAST(a AS DOUBLE) ELSE 0.0 END AS precio
  FROM bare
)
SELECT * FROM prices WHERE precio_estricto <> precio OR precio_digitos <> precio
"""

CARD_ATTRIBUTES = r"""
SELECT card_id,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(atributos, '(\d+)\s*dorm', 1), '') AS BIGINT), 0) AS dormitorios,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(atributos, '(\d+)\s*baño', 1), '') AS BIGINT), 0) AS banos,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(atributos, '(\d+)\s*m²', 1), '') AS BIGINT), 0) AS m2
FROM rental_cards WHERE portal_id IN (3, 4, 5)
"""

TAKE_QUOTA = r"""
WITH valid AS (
  SELECT * FROM rental_cards
  WHERE length(regexp_replace(titulo, '""" + UNICODE_SPACE + r"""', '', 'g')) > 0
    AND length(regexp_replace(precio_crudo, '""" + UNICODE_SPACE + r"""', '', 'g')) > 0
), ranked AS (
  SELECT card_id, portal_id, pagina, card_pos,
         CAST(row_number() OVER (PARTITION BY portal_id ORDER BY pagina, card_pos, card_id) AS INTEGER) AS rango
  FROM valid
)
SELECT * FROM ranked WHERE rango <= 500
"""

TAKE_TAIL = r"""
WITH ranked AS (
  SELECT card_id, pagina, card_pos,
         CAST(row_number() OVER (PARTITION BY portal_id, pagina ORDER BY card_pos DESC, card_id DESC) AS INTEGER) AS rango
  FROM rental_cards WHERE portal_id = 5
)
SELECT * FROM ranked WHERE rango <= 20
"""

PIVOT_SPEC_ROWS = r"""
WITH t AS (
  SELECT enlace, pos, lower(texto) AS t,
         TRY_CAST(NULLIF(regexp_extract(lower(texto), '([0-9]+)', 1), '') AS BIGINT) AS num
  FROM spec_rows
), c AS (
  SELECT enlace, pos, num, t,
         CASE WHEN contains(t, 'superficie total') THEN 'm2'
              WHEN contains(t, 'dormitorios') THEN 'dormitorios'
              WHEN contains(t, 'baños') THEN 'banos'
              WHEN contains(t, 'estacionamiento') THEN 'estacionamiento'
              WHEN contains(t, 'piscina') AND contains(t, 'sí') THEN 'piscina'
              WHEN contains(t, 'quincho') AND contains(t, 'sí') THEN 'quincho'
              WHEN contains(t, 'terraza') AND contains(t, 'sí') THEN 'terraza'
              WHEN contains(t, 'gimnasio') AND contains(t, 'sí') THEN 'gimnasio'
              WHEN contains(t, 'lavander') AND contains(t, 'sí') THEN 'lavanderia' END AS regla
  FROM t
), v AS (
  SELECT enlace, pos, regla,
         CASE WHEN regla IN ('m2', 'dormitorios', 'banos') THEN num
              WHEN regla = 'estacionamiento' THEN
                   CASE WHEN num > 0 THEN num WHEN contains(t, 'sí') OR contains(t, 'si') THEN 1 END
              WHEN regla IS NOT NULL THEN 1 END AS valor
  FROM c
)
SELECT enlace,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'm2' AND valor IS NOT NULL), 0) AS m2,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'dormitorios' AND valor IS NOT NULL), 0) AS dormitorios,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'banos' AND valor IS NOT NULL), 0) AS banos,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'estacionamiento' AND valor IS NOT NULL), 0) AS estacionamiento,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'piscina' AND valor IS NOT NULL), 0) AS piscina,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'quincho' AND valor IS NOT NULL), 0) AS quincho,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'terraza' AND valor IS NOT NULL), 0) AS terraza,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'gimnasio' AND valor IS NOT NULL), 0) AS gimnasio,
  COALESCE(arg_max(valor, pos) FILTER (WHERE regla = 'lavanderia' AND valor IS NOT NULL), 0) AS lavanderia
FROM v GROUP BY enlace
"""

PLAN_PAGE_URLS = r"""
WITH pages AS (
  SELECT portal_id, base_url, estilo_pagina, CAST(UNNEST(range(pagina_desde, pagina_hasta + 1)) AS INTEGER) AS pagina
  FROM portals WHERE pagina_hasta >= pagina_desde
)
SELECT portal_id, pagina,
       CASE WHEN estilo_pagina = 'amp_page' THEN base_url || '&page=' || pagina
            WHEN pagina = 1 THEN base_url
            WHEN estilo_pagina = 'query_page' THEN base_url || '?page=' || pagina
            WHEN estilo_pagina = 'query_p' THEN base_url || '?p=' || pagina
            WHEN estilo_pagina = 'offset48' THEN base_url || '/_Desde_' || ((pagina - 1) * 48 + 1) || '_NoIndex_True'
       END AS url
FROM pages
"""

FLAG_BLOCKED_PAGES = r"""
SELECT page_id, portal_id,
       contains(lower(html), 'captcha') OR contains(lower(html), 'robot') AS bloqueada,
       contains(lower(html), 'captcha') OR contains(lower(html), 'unusual activity') AS bloqueada_amplia
FROM listing_pages
"""
