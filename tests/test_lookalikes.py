import datetime as dt
import re

import idna

from tests.plain_tables import clean
from zonelens.functions.idna_names import encode_host
from zonelens.operators.lookalikes import brand_lookalikes
from zonelens.plans.corpus import brand_lookalikes_job
from zonelens.tables import load

NAMES_FEEDS = "dataset in ('certstream_raw', 'new_domains', 'zone_deltas')"


def fold(text):
    for a, b in zip("0135аеорс", "olesaeopc"):
        text = text.replace(a, b)
    return text.replace("3", "e").replace("rn", "m")


def one_edit(a, b):
    letters = set(a + b)
    near = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    near |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in near - {a}


def unicode_name(name):
    def label(x):
        try:
            return idna.ulabel(x) if x.startswith("xn--") else x
        except (idna.IDNAError, UnicodeError):
            return x
    return ".".join(map(label, name.split(".")))


def test_lookalikes_equal_a_comparison_with_every_brand(spark, odd_root):
    brands = {}
    for r in load(spark, odd_root, "watch").where("list = 'brand'").collect():
        name = (r.name or "").strip().lower()
        if name and not name.startswith("#"):
            brands.setdefault(name, set()).update({clean(r.domain)} - {""})
    seen = {}
    rows = [(n, r.ingested_at) for r in load(spark, odd_root, "feed_events").where(NAMES_FEEDS).collect() for n in [r.domain, *(r.san_domains or [])]]
    rows += [(r.name, r.observed_at) for r in load(spark, odd_root, "later_answers").collect()]
    for name, at in rows:
        if clean(name):
            seen[clean(name)] = min(at, seen.get(clean(name), at))
    want = {}
    for name, at in seen.items():
        host = encode_host(name, True)
        for word in set(re.split(r"[.-]", unicode_name(name))) - {""}:
            for brand, own in brands.items():
                kind = "lookalike" if fold(word) == fold(brand) else "misspelt" if one_edit(fold(word), fold(brand)) else None
                if kind and word != brand and not any(host == d or host.endswith("." + d) for d in own):
                    key = host, brand, word
                    want[key] = kind, min(at, want.get(key, (kind, at))[1])
    got = {(r.name, r.brand, r.word): (r.kind, r.first_seen) for r in brand_lookalikes_job(spark, odd_root).collect()}
    assert got == want and {kind for kind, _ in want.values()} == {"lookalike", "misspelt"}


def test_made_up_names(spark):
    day = dt.datetime(2026, 10, 1)
    cyrillic = encode_host("\u043ervel.test", True)
    names = ["my-orvel.test", "0rvel.test", cyrillic, "\u043ervel.test", "orvle.test", "orvelles.test", "shop.orvl.test", "or-vel.test", "x.0rvel.com"]
    names = spark.createDataFrame([(n, day) for n in names], "name string, first_seen timestamp_ntz")
    watch = spark.createDataFrame([("brand", " Orvel", "0rvel.com", None), ("keyword", "orvle", None, "3")], "list string, name string, domain string, weight_text string")
    got = sorted((r.name, r.word, r.kind) for r in brand_lookalikes(names, watch).collect())
    assert got == sorted([("0rvel.test", "0rvel", "lookalike"), (cyrillic, "\u043ervel", "lookalike"), ("orvle.test", "orvle", "misspelt"), ("shop.orvl.test", "orvl", "misspelt")])
