"""Text features: normalisation, first-match classifiers, keyword flags and keys."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _freeze(v):
    if isinstance(v, (str, int, float, bool, type(None))):
        return v
    if isinstance(v, (list, tuple)):
        items = tuple(_freeze(x) for x in v)
        return None if any(x is _UNHASHABLE for x in items) else items
    if isinstance(v, dict):
        items = tuple((k, _freeze(x)) for k, x in v.items())
        return None if any(x is _UNHASHABLE for _, x in items) else ("dict", items)
    return _UNHASHABLE


_UNHASHABLE = object()


def reusable(fn):
    """Build an expression once per process when it is called with plain arguments.

    Column expressions are unresolved trees over column names, so one built
    object can serve every DataFrame; building a wide parsing expression takes
    many round trips to the JVM. Calls with ``Column`` arguments are built
    each time.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        key = (_freeze(args), _freeze(kwargs))
        if _UNHASHABLE in key or key[0] is None or key[1] is None:
            return fn(*args, **kwargs)
        try:
            return cache[key]
        except KeyError:
            out = cache[key] = fn(*args, **kwargs)
            return out
        except TypeError:
            return fn(*args, **kwargs)

    return wrapper


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_all(c: Column, parts: Iterable[str]) -> Column:
    """Remove every occurrence of each literal substring."""
    for p in parts:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


@reusable
def strip_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space, including no-break spaces."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


@reusable
def has_text(c) -> Column:
    """True when the text has at least one character that is not Unicode white space."""
    return F.coalesce(as_col(c).rlike(r"(?U)\S"), F.lit(False))


@reusable
def normalize_location(c) -> Column:
    """Lower-case and strip spaces; NULL stays NULL."""
    return F.trim(F.lower(as_col(c)))


@reusable
def search_text(*cols) -> Column:
    """``lower(a + ' ' + b ...)``; NULL when any part is NULL, as the reports expect."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(as_col(c))
    return F.lower(F.concat(*parts))


@reusable
def brand_from_title(c) -> Column:
    """Text before the first U+0020 space, case kept; a leading space gives ''."""
    return F.substring_index(as_col(c), " ", 1)


@reusable
def classify_contains(c, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label of the first rule whose substring occurs in the text, else ``default``."""
    c = as_col(c)
    out = F.lit(default)
    for needle, label in reversed(list(rules)):
        out = F.when(c.contains(needle), F.lit(label)).otherwise(out)
    return out


@reusable
def classify_regex(c, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label of the first rule whose case-insensitive pattern matches, else ``default``."""
    c = as_col(c)
    out = F.lit(default)
    for pattern, label in reversed(list(rules)):
        out = F.when(F.coalesce(c.rlike("(?i)" + pattern), F.lit(False)), F.lit(label)).otherwise(out)
    return out


@reusable
def keyword_flag(c, words: Iterable[str], whole_word: bool = False) -> Column:
    """1 when any word is a substring of the text, else 0 (NULL text gives 0).

    With ``whole_word`` a word counts only whole or with a plural 's', and not
    after 'no' or 'sin', so ``tecnologia`` has no ``logia`` and ``sin piscina`` no pool.
    """
    c = as_col(c)
    cond = F.lit(False)
    if whole_word:
        edge, any_word = r"[\p{L}\p{N}]", "|".join(words)
        denied = rf"(?<!(?<!{edge})(?:no|sin)\s{{1,100}})"
        # The lookahead spares most positions the costly look back for a denial.
        cond = F.coalesce(c.rlike(rf"(?U)(?<!{edge})(?={any_word}){denied}(?:{any_word})s?(?!{edge})"), cond)
    else:
        for w in words:
            cond = cond | F.coalesce(c.contains(w), F.lit(False))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


@reusable
def composite_key(cols: Sequence, sep: str = "_") -> Column:
    """Parts joined with ``sep``; NULL when any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(as_col(c))
    return F.concat(*parts)


# City rules of the rent reports, tested in this order on the original text.
REPORT_CITY_RULES = [("La Serena", "La Serena"), ("Coquimbo", "Coquimbo")]
# City rules of the lower-cased location of the consolidated table.
LOWER_CITY_RULES = [("la serena", "La Serena"), ("coquimbo", "Coquimbo")]
# City rules of the capture jobs of portals 2-5: Coquimbo is tested first there.
CAPTURE_CITY_RULES = [("coquimbo", "Coquimbo"), ("la serena", "La Serena")]
OTHER_ZONES = "Otras zonas"

# Specialty of a pet-food product: first case-insensitive pattern wins; default General Care.
SPECIALTY_RULES = [
    ("Hypoallergenic", "Hypoallergenic"),
    ("Gastrointestinal|Gastroenteric|Biome", "Digestive"),
    ("Metabolic|Weight|Obesity", "Weight management"),
    ("Atopic|Sensitives", "Dermatological"),
    ("Struvite|Urinary", "Urinary"),
    ("Mobility|j/d", "Joint Care"),
]
DEFAULT_SPECIALTY = "General Care"

# Amenity words searched in title + description of the first portal's tiles.
AVISO_AMENITIES = {
    "piscina": ["piscina"],
    "quincho": ["quincho", "asador"],
    "terraza": ["terraza", "balcon", "balcón"],
    "gimnasio": ["gimnasio", "gym"],
    "lavanderia": ["lavanderia", "lavandería", "logia"],
}
# Amenity words searched in the body of the second portal's detail pages.
FICHA_AMENITIES = {
    "estacionamiento": ["estacionamiento"],
    "piscina": ["piscina"],
    "quincho": ["quincho"],
    "terraza": ["terraza"],
    "gimnasio": ["gimnasio"],
    "lavanderia": ["lavander"],
}
# Amenity words of the per-city amenity report over the first portal's cards.
REPORT_AMENITIES = {
    "gimnasio": ["gimnasio", "gym"],
    "quinchos": ["quincho", "asador"],
    "terraza": ["terraza", "balcon", "balcón"],
    "lavanderia": ["lavanderia", "lavandería", "logia"],
    "mascotas": ["mascota", "pet friendly"],
}
