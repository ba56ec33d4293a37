"""Page jobs against a plain-Python reading of the stored pages (regular expressions, not the parser)."""

import collections
import html
import os
import re
from urllib.parse import urljoin

import pyarrow.parquet as pq

from vitrina.plans import pages

NEXT = {1: r'<a class="paginacion__siguiente([^"]*)"(?: href="([^"]*)")?', 2: r'<a rel="next"(?: href="([^"]*)")?',
        "shop": r'<li class="siguiente"><a(?: href="([^"]*)")?'}


def expected_next(portal, url, body):
    low = body.lower()
    if "captcha" in low or "robot" in low:
        return None
    if portal == 1:
        m = re.search(NEXT[1], body)
        if not m or "paginacion--deshabilitado" in m.group(1) or m.group(2) is None:
            return None
        href = m.group(2)
    elif portal == 2 or 6 <= portal <= 12:
        m = re.search(NEXT[2] if portal == 2 else NEXT["shop"], body)
        if not m or m.group(1) is None:
            return None
        href = m.group(1)
    else:
        return None
    return urljoin(url, html.unescape(href))


def test_next_links_and_capture_health(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    exp = {r["page_id"]: expected_next(r["portal_id"], r["url"], r["html"]) for r in table}
    got = {r.page_id: r.next_url for r in pages.run_next_page_links(spark, sf001).collect()}
    assert got == exp
    health = collections.defaultdict(lambda: [0, 0, 0, set()])
    for r in table:
        h = health[(r["portal_id"], r["capturado_en"].date())]
        low = r["html"].lower()
        h[0] += 1
        h[1] += "captcha" in low or "robot" in low
        h[2] += exp[r["page_id"]] is None
        h[3].add(r["url"])
    out = {(r.portal_id, r.dia): (r.paginas, r.bloqueadas, r.sin_siguiente, r.urls)
           for r in pages.run_capture_health_by_portal(spark, sf001).collect()}
    assert out == {k: (v[0], v[1], v[2], len(v[3])) for k, v in health.items()}


def test_product_card_counts(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    exp = collections.Counter()
    for r in table:
        low = r["html"].lower()
        if 6 <= r["portal_id"] <= 12 and not ("captcha" in low or "robot" in low):
            exp[r["page_id"]] = len(re.findall(r'<div class="producto"', r["html"]))
    got = collections.Counter({k: v for k, v in collections.Counter(
        r.page_id for r in pages.run_resolve_product_skus(spark, sf001).collect()).items()})
    assert got == +exp


def test_rental_and_ficha_card_counts(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    tiles, fichas = collections.Counter(), collections.Counter()
    for r in table:
        low = r["html"].lower()
        if "captcha" in low or "robot" in low:
            continue
        if r["portal_id"] == 1:
            for block in re.split(r'<div class="aviso[ "]', r["html"])[1:]:
                t = re.search(r'class="aviso__titulo">(.*?)</h2>', block, re.S)
                p = re.search(r'class="aviso__precio">(.*?)</p>', block, re.S)
                if t and p and html.unescape(re.sub("<[^>]*>", "", t.group(1))).strip() and \
                        html.unescape(re.sub("<[^>]*>", "", p.group(1))).strip():
                    tiles[r["page_id"]] += 1
        elif r["portal_id"] == 2:
            fichas[r["page_id"]] = len(re.findall(r'<article class="ficha"', r["html"]))
    got_tiles = collections.Counter(row.page_id for row in pages.run_extract_rental_cards(spark, sf001).collect())
    got_fichas = collections.Counter(row.page_id for row in pages.run_extract_ficha_cards(spark, sf001).collect())
    assert got_tiles == +tiles and got_fichas == +fichas


def test_encoded_links_against_python(spark, sf001):
    import base64
    import binascii

    rows = pq.read_table(os.path.join(sf001, "rental_cards.parquet")).to_pylist()
    exp = {}
    for r in rows:
        if r["portal_id"] != 2 or not r["data_listingid"]:
            continue
        tok = r["data_clickdestination"]
        if tok:
            try:
                raw = base64.b64decode(tok, validate=True)
            except (binascii.Error, ValueError):
                continue
            link = "https://buscacasa.example" + raw.decode("utf-8", errors="ignore")
        else:
            link = "https://buscacasa.example/propiedad_id_" + r["data_listingid"]
        if "javascript" not in link:
            exp[r["card_id"]] = link
    from vitrina.plans import cards
    got = {r.card_id: r.enlace for r in cards.run_resolve_encoded_links(spark, sf001).collect()}
    assert got == exp


def test_details_by_position_against_python(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "rental_cards.parquet")).to_pylist()
    exp = {}
    for r in rows:
        if r["portal_id"] != 1 or r["detalles"] is None:
            continue
        items = [html.unescape(re.sub("<[^>]*>", "", x)).strip() for x in r["detalles"]]
        exp[r["card_id"]] = tuple(items[i] if i < len(items) else "0" for i in range(3))
    from vitrina.plans import cards
    got = {r.card_id: (r.dormitorios, r.estacionamientos, r.banos) for r in cards.run_details_by_position(spark, sf001).collect()}
    assert got == exp


def test_product_skus_against_regex(spark, sf001):
    import json

    table = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    exp = {}
    for r in table:
        low = r["html"].lower()
        if not 6 <= r["portal_id"] <= 12 or "captcha" in low or "robot" in low:
            continue
        for pos, block in enumerate(re.split(r'<div class="producto"', r["html"])[1:]):
            head = block.split(">", 1)[0]
            data = re.search(r'data-product-card-data="([^"]*)"', head)
            item = re.search(r'data-itemid="([^"]*)"', head)
            href = re.search(r'<a href="([^"]*)"', block)
            sku = None
            if data:
                try:
                    v = json.loads(html.unescape(data.group(1))).get("id")
                    sku = str(v) if v not in (None, "") else None
                except ValueError:
                    sku = None
            if not sku and item and item.group(1):
                sku = item.group(1)
            if not sku and href:
                sku = html.unescape(href.group(1)).rsplit("-", 1)[-1].replace(".html", "") or None
            exp[(r["page_id"], pos)] = sku or "Sin ID"
    got = {(row.page_id, row.card_pos): row.sku_id for row in pages.run_resolve_product_skus(spark, sf001).collect()}
    assert got == exp


def test_pet_product_rows_against_regex(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    portals = {r["portal_id"]: r for r in pq.read_table(os.path.join(sf001, "portals.parquet")).to_pylist()}
    skus = {(r.page_id, r.card_pos): r.sku_id for r in pages.run_resolve_product_skus(spark, sf001).collect()}

    def text(m):
        return html.unescape(re.sub("<[^>]*>", "", m)).strip() if m is not None else None

    exp = {}
    for r in table:
        low = r["html"].lower()
        if not 6 <= r["portal_id"] <= 12 or "captcha" in low or "robot" in low:
            continue
        for pos, block in enumerate(re.split(r'<div class="producto"', r["html"])[1:]):
            block = block.split('<div class="producto"')[0]
            marca = re.search(r'class="producto__marca">(.*?)</span>', block)
            title = re.search(r'class="producto__titulo">(.*?)</h3>', block, re.S)
            nombre = None
            if title:
                tail = re.split(r"<[^>]*>", title.group(1))[-1]
                nombre = html.unescape(tail).strip() or None
            price = re.search(r'class="producto__precio" data-min-price="([^"]*)"', block)
            price = price.group(1) if price and price.group(1) else None
            if price is None:
                pv = re.search(r'class="precio-valor">(.*?)</span>', block)
                price = text(pv.group(1)) if pv else None
            pum = re.search(r'class="producto__pum">(.*?)</span>', block)
            rating = re.search(r'data-rating="([^"]*)"', block)
            resenas = re.search(r'class="producto__resenas">(.*?)</span>', block)
            row = dict(
                sku_id=skus[(r["page_id"], pos)], marca=(text(marca.group(1)) if marca else None) or "S/M",
                precio_raw=price or "0.0", formato_raw=(nombre or "Sin nombre") + " " + (text(pum.group(1)) if pum else ""),
                rating=(rating.group(1) if rating else None) or "0",
                opiniones=text(resenas.group(1)).replace("(", "").replace(")", "").strip() if resenas else "0",
                tienda=portals[r["portal_id"]]["nombre"], moneda=portals[r["portal_id"]]["moneda"],
                fecha_captura=r["capturado_en"].strftime("%Y-%m-%d %H:%M:%S"))
            if row["precio_raw"] != "0.0" and row["sku_id"] != "Sin ID":
                exp[(r["page_id"], pos)] = row
    got = {(row.page_id, row.card_pos): {k: v for k, v in row.asDict().items() if k not in ("page_id", "card_pos")}
           for row in pages.pet_products(pages.listing_pages(spark, sf001), pages.read_table(spark, sf001, "portals")).collect()}
    assert got == exp


def test_detail_texts_against_regex(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "detail_pages.parquet")).to_pylist()
    exp = collections.Counter()
    for r in rows:
        if r["estado_http"] != 200:
            continue
        body = r["html"]
        if r["portal_id"] == 1:
            blocks = re.findall(r'<div class="acerca__texto">(.*?)</div>', body, re.S)
        elif r["portal_id"] == 2:
            main = re.search(r"<main>(.*?)</main>", body, re.S)
            blocks = re.findall(r"<p[^>]*>(.*?)</p>", main.group(1), re.S) if main else []
        elif r["portal_id"] == 3:
            sec = re.search(r'<section class="descripcion">(.*?)</section>', body, re.S)
            blocks = re.findall(r"<p[^>]*>(.*?)</p>", sec.group(1), re.S) if sec else []
        else:
            blocks = []
        for i, b in enumerate(blocks):
            exp[(r["enlace"], r["capturado_en"], i, html.unescape(re.sub("<[^>]*>", "", b)).strip())] += 1
    got = collections.Counter((row.enlace, row.capturado_en, row.pos, row.texto)
                              for row in pages.run_detail_description_text(spark, sf001).collect())
    assert got == exp


def test_page_titles_against_python(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    exp = {}
    for r in rows:
        m = re.search(r"<title[^>]*>(.*?)</title>", r["html"], re.S | re.I)
        exp[r["page_id"]] = html.unescape(m.group(1)).strip() if m else None
    got = {row.page_id: row.titulo for row in pages.run_page_titles(spark, sf001).collect()}
    assert got == exp and all(v for v in exp.values())
