"""HTML pass on small pages made up for the tests."""

import pytest
from pyspark.sql import functions as F

from vitrina.functions.html import page_title
from vitrina.operators import extract
from vitrina.operators.extract import CardProfile, Field, attr_of, extract_blocks, extract_cards, text_of
from vitrina.operators.htmldom import inner_html, parse
from vitrina.plans.pages import PRODUCTO, next_page_links, rental_tiles

# A made-up result page: an advert without fields, an entity in a title, an unclosed <p>,
# a script holding '</p>', and a disabled next link.
PAGE = """<!DOCTYPE html><html><head><title>Arriendos &#8211; p&aacute;gina 1</title>
<script>var p = "</p>";</script></head><body><main>
<div class="aviso"><a class="aviso__enlace" href="https://x.example/1"><h2 class="aviso__titulo">Depto &amp; vista</h2></a>
<p class="aviso__precio">$500.000</p><p class="aviso__ubicacion"> La Serena </p>
<ul><li class="aviso__detalle"><svg><use href="#bed"></use></svg>2 dorm.</li><li class="aviso__detalle">1 ba&ntilde;o</li></ul>
<p class="aviso__descripcion">Con piscina.<br>Linda vista</div>
<div class="aviso aviso--publicidad"><span>Publicidad</span></div>
<div class="aviso"><h2 class="aviso__titulo">   </h2><p class="aviso__precio">$1</p></div>
<div class="aviso"><h2 class="aviso__titulo">Casa</h2><p class="aviso__precio">$700.000</p></div>
</main><nav><a class="paginacion__siguiente paginacion--deshabilitado" href="?page=2">Siguiente</a></nav>
<footer><p>uno<p>dos</footer></body></html>"""


def test_tree_handles_unclosed_and_scripts():
    root = parse(PAGE)
    assert [p.text() for p in root.select("footer p")] == ["uno", "dos"]
    assert root.select_first("title").text() == "Arriendos – página 1"
    assert len(root.select(".aviso")) == 4
    item = root.select(".aviso__detalle")[0]
    assert inner_html(item, PAGE) == '<svg><use href="#bed"></use></svg>2 dorm.'
    assert root.select(".aviso__detalle")[1].text() == "1 baño"


@pytest.mark.parametrize("path, hrefs", [
    ("a", ["/1", "/2", None]), ("a[href]", ["/1", "/2"]), ("a[rel=next]", ["/2"]), (".card a", ["/1"]), ("main .card a.go", ["/1"]),
    ("main main a", []), ("nav li.next a[href]", ["/2"]), ("p.go", [])])
def test_element_names(path, hrefs):
    root = parse("<main><div class='x card'><b><a class='go' href='/1'>1</a></b></div></main>"
                 "<nav><li class='next'><a rel='next' href='/2'>2</a></li><a rel='nofollow'>3</a></nav>")
    assert [a.attrs.get("href") for a in root.select(path)] == hrefs


@pytest.mark.parametrize("path", ["", "a > b", "a, b", "#id", "a[href^=x]"])
def test_other_forms_are_refused(path):
    with pytest.raises(ValueError, match="element names"):
        parse("<a>1</a>").select(path)


def _pages(spark, html, portal=1, url="https://portal.example/arriendo"):
    return spark.createDataFrame([(1, portal, url, 1, None, html)],
                                 "page_id long, portal_id long, url string, pagina int, capturado_en timestamp_ntz, html string")


def test_rental_tiles(spark):
    rows = rental_tiles(_pages(spark, PAGE)).orderBy("card_pos").collect()
    assert [(r.card_pos, r.titulo) for r in rows] == [(0, "Depto & vista"), (3, "Casa")]
    first, last = rows
    assert first.ubicacion == "La Serena" and last.ubicacion == "Sin ubicación"
    assert first.enlace == "https://x.example/1" and last.enlace is None
    assert first.detalles[1] == "1 ba&ntilde;o" and last.detalles == []
    assert first.descripcion == "Con piscina.Linda vista"


def test_block_pages_are_skipped(spark):
    # A made-up bot-check page.
    blocked = "<html><body><p>Confirma que no eres un robot</p><div class='aviso'><h2 class='aviso__titulo'>x</h2></div></body></html>"
    assert rental_tiles(_pages(spark, blocked)).count() == 0


def test_next_links(spark):
    pages = spark.createDataFrame([
        (1, 1, "https://p.example/a", PAGE),
        (2, 1, "https://p.example/a?page=1", '<a class="paginacion__siguiente" href="?page=2&amp;x=1">S</a>'),
        (3, 2, "https://b.example/s", '<a rel="next" href="/s?p=2">S</a>'),
        (4, 7, "https://t.example/c", '<li class="siguiente"><a>no href</a></li>'),
        (5, 3, "https://o.example/", '<a class="paginacion__siguiente" href="/2">S</a>'),
    ], "page_id long, portal_id long, url string, html string")
    got = {r.page_id: r.next_url for r in next_page_links(pages).collect()}
    assert got == {1: None, 2: "https://p.example/a?page=2&x=1", 3: "https://b.example/s?p=2", 4: None, 5: None}


def test_page_title(spark):
    df = spark.createDataFrame([(PAGE,), ("<html><TITLE lang='es'> A &amp; B </TITLE></html>",), ("<p>sin título</p>",)], "h string")
    assert [r[0] for r in df.select(page_title("h")).collect()] == ["Arriendos – página 1", "A & B", None]


def test_product_profile_fallbacks(spark):
    # A made-up shop page.
    html = """<div class="producto" data-product-card-data='{"id": "X-1"}'><a href="/a-b-77.html">
    <h3 class="producto__titulo"><span class="producto__marca">Marca</span> Nombre largo </h3></a>
    <span class="producto__precio" data-min-price=""></span><span class="precio-valor">12,50 €</span>
    <div class="v" data-rating="4.1"></div></div>
    <div class="producto"><h3 class="producto__titulo"><span class="producto__marca"></span></h3></div>"""
    rows = extract_cards(_pages(spark, html, portal=6), PRODUCTO).orderBy("card_pos").collect()
    a, b = rows
    assert (a.card_json, a.href, a.marca, a.nombre, a.precio, a.rating) == ('{"id": "X-1"}', "/a-b-77.html", "Marca", "Nombre largo", "12,50 €", "4.1")
    assert (b.marca, b.nombre, b.precio, b.rating) == (None, None, None, None)


def test_text_blocks(spark):
    df = spark.createDataFrame([("e", "main p", "<main><p> a </p><div><p>b &lt;c&gt;</p></div></main><p>z</p>")],
                               "enlace string, sel string, html string")
    got = [(r.pos, r.texto) for r in extract_blocks(df, "sel", ["enlace"]).orderBy("pos").collect()]
    assert got == [(0, "a"), (1, "b <c>")]


def test_custom_profile_with_many_and_container_fields(spark):
    profile = CardProfile("article", {"id": attr_of("", "data-id"), "all": Field((("li", "text"),), many=True),
                                      "title": text_of("h1")})
    html = "<article data-id='7'><h1>T</h1><ul><li>a<li>b</ul></article><article></article>"
    rows = extract_cards(_pages(spark, html), profile).orderBy("card_pos").collect()
    assert [(r.id, r.all, r.title) for r in rows] == [("7", ["a", "b"], "T"), (None, [], None)]


def test_workers_hold_few_pages_at_once(spark, monkeypatch):
    def memory_in_use(source):
        with open("/proc/self/statm") as f:
            return parse(f"<p id={int(f.read().split()[1]) * 4096 >> 20}></p>")

    def most(n):
        pages = spark.range(0, n, 1, 1).select(F.col("id").alias("page_id"), F.concat(F.repeat(F.lit("x"), 20_000), "id").alias("html"))
        rows = extract_cards(pages, CardProfile("p", {"mb": attr_of("", "id")})).collect()
        assert sorted(r.page_id for r in rows) == list(range(n))
        return max(int(r.mb) for r in rows)

    monkeypatch.setattr(extract, "parse", memory_in_use)
    assert most(3000) < most(1) + 30


def test_next_links_need_few_pages_in_memory(spark, monkeypatch):
    def memory_in_use(source):
        with open("/proc/self/statm") as f:
            return parse(f"<a class=paginacion__siguiente href={int(f.read().split()[1]) * 4096 >> 20}></a>")

    def most(n):
        pages = spark.range(0, n, 1, 1).select(F.col("id").alias("page_id"), F.lit(1).alias("portal_id"), F.lit("").alias("url"),
                                               F.concat(F.repeat(F.lit("x"), 20_000), "id").alias("html"))
        rows = next_page_links(pages).collect()
        assert sorted(r.page_id for r in rows) == list(range(n))
        return max(int(r.next_url) for r in rows)

    monkeypatch.setattr(extract, "parse", memory_in_use)
    assert most(3000) < most(1) + 30
