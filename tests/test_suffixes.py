from zonelens.operators.suffixes import with_registered_domain

RULES = [("com", False), ("uk", False), ("co.uk", False), ("*.ck", False), ("!www.ck", False),
         ("pages.example.com", True), ("*.apps.example.net", True), ("net", False)]


def brute_force(domain, rules):
    """Registrable domain and TLD by direct reading of the suffix-list algorithm."""
    labels = domain.split(".")
    best, exc = None, None
    for rule, _ in rules:
        r = rule.lower()
        if r.startswith("!"):
            parts = r[1:].split(".")
            if labels[-len(parts):] == parts and len(labels) >= len(parts):
                exc = max(exc or 0, len(parts) - 1)
            continue
        parts = r.split(".")
        if len(parts) > len(labels):
            continue
        if all(p == "*" or p == l for p, l in zip(parts, labels[-len(parts):])):
            best = max(best or 0, len(parts))
    n = exc if exc is not None else best
    if n is None:
        return labels[-1], ""
    reg = domain if n >= len(labels) else ".".join(labels[-(n + 1):])
    return reg, labels[-1]


def test_matches_brute_force(spark):
    domains = ["a.b.example.co.uk", "co.uk", "x.www.ck", "www.ck", "foo.bar.ck", "ck", "site.pages.example.com",
               "pages.example.com", "q.z.apps.example.net", "apps.example.net", "localhost", "a.b.unknown", "EXAMPLE.com"]
    rules = spark.createDataFrame(RULES, "rule string, is_private boolean")
    df = spark.createDataFrame([(d,) for d in domains], "domain string")
    got = {r.domain: (r.registered_domain, r.tld) for r in with_registered_domain(df, "domain", rules).collect()}
    expected = {d: brute_force(d.lower(), RULES) for d in domains}
    expected["EXAMPLE.com"] = ("example.com", "com")
    assert got == expected


def test_no_rows_lost_or_repeated(spark):
    rules = spark.createDataFrame(RULES, "rule string, is_private boolean")
    df = spark.createDataFrame([("a.co.uk",), ("a.co.uk",), (None,)], "domain string")
    out = with_registered_domain(df, "domain", rules).collect()
    assert len(out) == 3
