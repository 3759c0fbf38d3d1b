"""Tolerant town matching against a direct Python statement of the rule."""

import unicodedata

from builders import write_tables
from supplyflow.plans import marts


def reference_key(value):
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    kept = "".join(c for c in decomposed if not unicodedata.combining(c))
    return " ".join(kept.casefold().split())


def test_normalize_municipality(spark, scratch):
    towns = [("Córrego d'Anta", "MG", "Oeste"), ("Pará de Minas", "MG", "Centro"), ("Luz", "SP", "Norte")]
    # Made-up producer spellings: case, accents, spacing, decomposed accents, unknown towns, null.
    spellings = [
        "Córrego d'Anta", "CORREGO D'ANTA", "  córrego   d'anta ", "Córrego d'Anta",
        "Para de Minas", "Luz ", "Luzia", None, "",
    ]
    producers = [(i + 1, "Farm", s, "MG", 100.0) for i, s in enumerate(spellings)]
    folder = write_tables(spark, scratch, producers=producers, municipalities=towns)
    got = {r.producer_id: r for r in marts.normalize_municipality(spark, folder).collect()}
    canon = {reference_key(t[0]): t for t in towns}
    for pid, spelling in enumerate(spellings, start=1):
        row = got[pid]
        want = canon.get(reference_key(spelling))
        assert row.municipality == spelling
        assert row.matched == (want is not None)
        assert row.canonical_municipality == (want[0] if want else None)
        assert row.state == (want[1] if want else None)
        assert row.microregion == (want[2] if want else None)
