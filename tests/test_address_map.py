import ipaddress
import random

from pyspark.sql import functions as F
from zonelens.operators.address_map import lookup_in_map, stored_map
from zonelens.operators.risk import a_record_addresses, ip_lookup
from zonelens.tables import load

TABLES = ("addr_ranges", "asn_scores", "prefix_scores", "range_labels")


def test_map_serves_lookups_and_is_made_once_per_version(spark, small_root, tmp_path):
    tables = [load(spark, small_root, t) for t in TABLES]
    known = stored_map(spark, str(tmp_path), *tables)
    ips = a_record_addresses(load(spark, small_root, "observations"))
    want, got = ip_lookup(ips, *tables), lookup_in_map(ips, known)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    stored_map(spark, str(tmp_path), tables[0].unionByName(tables[0]).orderBy("end_int"), *tables[1:])
    assert len(list(tmp_path.iterdir())) == 1
    stored_map(spark, str(tmp_path), tables[0].where(F.col("asn") != 64512), *tables[1:])
    assert len(list(tmp_path.iterdir())) == 2
