"""Plain readings of stored tables, for tests that compare a job with a version in ordinary Python."""

import re

from zonelens.functions.idna_names import encode_host
from zonelens.tables import load


def clean(name):
    return re.sub(r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "", name or "").rstrip(".").lower()


def worklist(spark, root, table="domains", where="true"):
    names = {clean(r.domain) for r in load(spark, root, table).where(where).select("domain").collect()}
    return {encode_host(n, False) for n in names} - {""}


def txt(answer):
    answer = answer.strip()
    return "".join(re.findall(r'"([^"]*)"', answer)) if answer.startswith('"') and answer.endswith('"') and len(answer) > 1 else answer


def latest_positive(spark, root, *tables):
    """{(type, name): answers} of the latest positive row."""
    best = {}
    for table in tables:
        for r in load(spark, root, table).collect():
            if r.rcode == "NOERROR" and r.answers:
                key, at = (r.rtype.strip().upper(), clean(r.name)), (r.observed_at, r.seq)
                if key not in best or best[key][0] < at:
                    best[key] = at, [a.strip() for a in r.answers]
    return {key: answers for key, (_, answers) in best.items()}
