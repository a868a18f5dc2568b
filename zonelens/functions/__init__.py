"""Column expressions shared by the jobs: host names, addresses and answer text.

Everything here builds JVM-side expressions, except the IDNA and IPv6 helpers,
which are Arrow-batched pandas UDFs applied only to the rows that need them.
"""
