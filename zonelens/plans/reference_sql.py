"""Reference SQL (DuckDB dialect) stating what several jobs return, over the input tables as views.

Used by the tests to compare each job with an independent formulation.
"""

_CLEAN = "lower(regexp_replace(regexp_replace(domain, '^\\s+|\\s+$', '', 'g'), '\\.+$', ''))"

# Cleaned worklist domains, duplicates kept.
CLEAN_DOMAINS_SQL = f"""
select d as domain from (select {_CLEAN} as d from domains) where d is not null and d <> ''
"""

# Distinct cleaned domains with TLD and pacing bucket.
TLD_BUCKETS_SQL = f"""
with d as (select distinct {_CLEAN} as domain from domains),
t as (select domain, case when position('.' in domain) > 0 then regexp_extract(domain, '[^.]*$') else '' end as tld
      from d where domain is not null and domain <> '')
select domain, tld,
  case when tld in ('tk','ml','ga','gq','pw','cn','xyz','top','click','buzz','win','site','club','icu','bid','cam',
                    'date','monster','quest','xin') then 'highrisk'
       when tld = 'uk' then 'uk' when tld = 'de' then 'de' when tld in ('com','net') then 'com' else 'rest' end as bucket
from t
"""

# Source, class and dataset of each batch file.
FILE_PROVENANCE_SQL = """
with f as (select distinct batch_file, lower(batch_file) as n from domains)
select batch_file,
  case when n like '%brand_hits%' then 'certstream_brand_hits' when n like '%new_domains%' then 'certstream_new_domains'
       when n like '%signals%' then 'certstream_signals' when n like '%burst%' then 'certstream_burst' else 'zone_file' end as source,
  case when starts_with(n, 'prio_') then 'priority' when starts_with(n, 'new_') then 'new_domain'
       when starts_with(n, 'retry_') then 'retry' when starts_with(n, 'std_') then 'standard' else 'unknown' end as class,
  case when n like '%prio\\_%' escape '\\' then 'hourly_threat' else 'dns_expanded' end as dataset
from f
"""

# Distinct brand, keyword and platform watchlist rows.
WATCHLISTS_SQL = """
select distinct list, name,
  case when list = 'keyword' then try_cast(regexp_replace(weight_text, '^\\s+|\\s+$', '', 'g') as integer) end as weight,
  case when list = 'platform' then category end as category
from watch where name is not null and list in ('brand', 'keyword', 'platform')
"""

# Full corpus, duplicates kept.
CORPUS_FULL_SQL = """
select domain from domains where domain is not null and domain <> ''
union all
select domain from feed_events where dataset in ('new_domains', 'zone_deltas') and domain is not null and domain <> ''
"""

# Domains captured after the default export time.
CORPUS_SINCE_SQL = """
select distinct domain from feed_events
where dataset in ('new_domains', 'zone_deltas') and capture_timestamp > 1795000000 and domain is not null and domain <> ''
"""

# Hits routed to root or subdomain datasets.
SPLIT_HITS_SQL = """
select dataset, domain, root, case when domain = root then 'root' else 'subdomain' end as route,
       case when domain = root then dataset else dataset || '_subdomains' end as target
from feed_events where dataset in ('brand_hits', 'platform_hits') and domain is not null and root is not null
"""

# Penalty decision per TLD over all probes.
RESOLVER_PENALTIES_SQL = """
with a as (
  select tld, count(*) as tested, count(*) filter (where status in ('TIMEOUT', 'ERROR')) as failures,
         avg(response_time) as avg_response_time, bool_or(rcode = 'SERVFAIL') as sf
  from probes group by tld)
select tld, tested, failures, failures::double / tested as failure_rate, avg_response_time,
  (failures::double / tested > 0.3) or coalesce(avg_response_time > 3.0, false) or sf as in_penalty,
  coalesce(nullif(concat_ws(' | ', case when failures::double / tested > 0.3 then 'high_failure_rate' end,
                              case when avg_response_time > 3.0 then 'slow_responses' end,
                              case when sf then 'servfail' end), ''), 'OK') as reason,
  case when tld in ('com', 'uk') then 30 else 15 end as suggested_wait_min
from a
"""

# Throughput per TLD from one run per TLD and UTC day.
THROUGHPUT_REPORT_SQL = """
with runs as (select tld, cast(probed_at as date) as day, count(*) as domains, coalesce(sum(response_time), 0.0) as elapsed_s
              from probes group by 1, 2),
t as (select tld, sum(domains)::bigint as domains, sum(elapsed_s) as elapsed_s from runs group by tld)
select tld, domains, elapsed_s, case when elapsed_s > 0 then domains / elapsed_s else 0.0 end as domains_per_sec,
  case when (case when elapsed_s > 0 then domains / elapsed_s else 0.0 end) < 80 then 'slow'
       when (case when elapsed_s > 0 then domains / elapsed_s else 0.0 end) > 120 then 'fast' else 'ok' end as flag
from t
"""

# Routing signals per ASN of the address ranges.
ROUTING_SIGNALS_SQL = """
select r.asn, coalesce(s.asn_moas_ratio, 0.0) as asn_moas_ratio, s.moas_prefix_count, s.asn_total_prefix_count,
       coalesce(s.prefixes_churn_total, 0)::bigint as asn_churn_total
from (select distinct asn from addr_ranges) r left join asn_scores s on s.asn = r.asn
"""

_IPS = """
ips as (
  select distinct trim(a) as ip from (select unnest(answers) as a from observations where upper(trim(rtype)) = 'A')
  where regexp_full_match(trim(a), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
), ipi as (
  select ip, cast(split_part(ip,'.',1) as bigint)*16777216 + cast(split_part(ip,'.',2) as bigint)*65536
           + cast(split_part(ip,'.',3) as bigint)*256 + cast(split_part(ip,'.',4) as bigint) as ip_int from ips
)"""

# Best cloud range per address.
IP_CLOUD_SQL = f"""
with {_IPS}, c as (
  select i.ip, r.provider, r.class, row_number() over (partition by i.ip order by coalesce(r.class <> 'cdn', true),
         r.end_int - r.start_int, r.class is null, r.provider) as rn
  from ipi i join range_labels r on r.feed = 'cloud' and r.family = 4 and i.ip_int between r.start_int and r.end_int)
select i.ip, c.provider as cloud_provider, c.class as cloud_class from ipi i left join c on c.ip = i.ip and c.rn = 1
"""

# Riskiest IP-risk range per address.
IP_REPUTATION_SQL = f"""
with {_IPS}, c as (
  select i.ip, r.risk_score, r.risk_reason, row_number() over (partition by i.ip order by r.risk_score desc nulls last,
         r.end_int - r.start_int, r.risk_reason nulls last) as rn
  from ipi i join range_labels r on r.feed = 'risk' and i.ip_int between r.start_int and r.end_int)
select i.ip, c.risk_score as ip_risk_score, c.risk_reason as ip_risk_reason from ipi i left join c on c.ip = i.ip and c.rn = 1
"""

# Resolved threat rows in the six hours before 2027-01-01.
RESOLVED_THREATS_SQL = """
select domain,
  case when json_valid(records_json) then json_extract_string(records_json, '$.a[0]') end as a,
  case when json_valid(records_json) then json_extract_string(records_json, '$.ns[0]') end as ns,
  ip, country_dm, try_cast(regexp_extract(regexp_replace(asn, '^\\s+|\\s+$', '', 'g'), '^(?i)(?:AS)?([0-9]+)$', 1) as bigint) as asn,
  registrar, created_dt
from (select *, max(ingested_at) over () as latest from feed_events
      where dataset = 'threats' and (status is not null or records_json is not null))
where ingested_at >= latest - interval 6 hour
"""

_KEYED = """
obs as (
  select upper(regexp_replace(rtype, '^\\s+|\\s+$', '', 'g')) as rtype,
         lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\.+$', '')) as name,
         rcode, answers, ttl, observed_at, seq,
         rcode = 'NOERROR' and coalesce(len(answers), 0) > 0 as positive
  from observations
)"""

# Status per cleaned ASCII worklist domain from its NS, SOA and A rows.
CLASSIFY_STATUS_ASCII_SQL = f"""
with {_KEYED},
d as (select distinct {_CLEAN} as domain from domains),
dd as (select domain from d where domain is not null and domain <> '' and not regexp_matches(domain, '[^\\x00-\\x7F]')),
chosen as (
  select rtype, name,
         coalesce(arg_max(struct_pack(rcode := rcode, positive := positive), struct_pack(o := observed_at, s := seq))
                    filter (where positive),
                  arg_max(struct_pack(rcode := rcode, positive := positive), struct_pack(o := observed_at, s := seq))) as c
  from obs where rtype in ('NS', 'SOA', 'A') group by 1, 2),
w as (
  select dd.domain,
    max(case when c.rtype = 'NS' then c.c.rcode end) as ns_rc, bool_or(case when c.rtype = 'NS' then c.c.positive end) as ns_p,
    max(case when c.rtype = 'SOA' then c.c.rcode end) as soa_rc, bool_or(case when c.rtype = 'SOA' then c.c.positive end) as soa_p,
    max(case when c.rtype = 'A' then c.c.rcode end) as a_rc, bool_or(case when c.rtype = 'A' then c.c.positive end) as a_p
  from dd left join chosen c on c.name = dd.domain group by dd.domain)
select domain,
  case when coalesce(ns_p, false) or coalesce(soa_p, false) or coalesce(a_p, false) then 'alive'
       when ns_rc = 'NXDOMAIN' and soa_rc = 'NXDOMAIN' and a_rc = 'NXDOMAIN' then 'dormant' else 'needs_retry' end as status,
  case when coalesce(ns_p, false) or coalesce(soa_p, false) or coalesce(a_p, false) then null
       when ns_rc = 'NXDOMAIN' and soa_rc = 'NXDOMAIN' and a_rc = 'NXDOMAIN' then null
       when ns_rc = 'SERVFAIL' and soa_rc = 'SERVFAIL' and a_rc = 'SERVFAIL' then 'all_servfail'
       when ns_rc = 'TIMEOUT' and soa_rc = 'TIMEOUT' and a_rc = 'TIMEOUT' then 'all_timeout' else 'all_failed' end as reason
from w
"""

# Changed flag per key between the latest rows at 2027-01-01 and at 2026-11-15.
ANSWER_CHANGES_SQL = f"""
with {_KEYED},
k as (
  select rtype, name,
    arg_max(struct_pack(r := rcode, a := list_sort(list_transform(coalesce(answers, []), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')))),
            struct_pack(o := observed_at, s := seq)) filter (where observed_at <= timestamp '2027-01-01') as cur,
    arg_max(struct_pack(r := rcode, a := list_sort(list_transform(coalesce(answers, []), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')))),
            struct_pack(o := observed_at, s := seq)) filter (where observed_at <= timestamp '2026-11-15') as prev
  from obs group by 1, 2)
select rtype, name, prev is null or cur.r is distinct from prev.r or cur.a is distinct from prev.a as changed
from k where cur is not null
"""

# PTR host of every address in A answers.
REVERSE_LOOKUP_SQL = f"""
with {_KEYED},
ips as (select distinct regexp_replace(a, '^\\s+|\\s+$', '', 'g') as ip
        from (select unnest(answers) as a from obs where rtype = 'A') where a is not null),
v as (select ip, regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{3}}') as ok,
             split_part(ip, '.', 4) || '.' || split_part(ip, '.', 3) || '.' || split_part(ip, '.', 2) || '.' || split_part(ip, '.', 1) || '.in-addr.arpa' as rev
      from ips),
p as (select name, arg_max(struct_pack(a := answers, r := rcode, t := ttl), struct_pack(o := observed_at, s := seq)) as l
      from obs where rtype = 'PTR' group by name)
select v.ip,
  case when not v.ok then '' else coalesce(lower(regexp_replace(regexp_replace(p.l.a[1], '^\\s+|\\s+$', '', 'g'), '\\.+$', '')), '') end as ptr,
  case when not v.ok then 'ERROR' else p.l.r end as rcode,
  case when not v.ok then 0 else p.l.t end as ttl
from v left join p on v.ok and p.name = v.rev
"""

_ASCII_DOMAINS = """d as (select distinct lower(regexp_replace(regexp_replace(domain, '^\\s+|\\s+$', '', 'g'), '\\.+$', '')) as domain from domains),
dd as (select domain from d where domain is not null and domain <> '' and not regexp_matches(domain, '[^\\x00-\\x7F]'))"""

# Wanted (type, name) keys of cleaned ASCII worklist domains without an unexpired answer at 2026-12-15.
PENDING_LOOKUPS_ASCII_SQL = f"""with {_KEYED}, {_ASCII_DOMAINS},
w as (select t.rtype, dd.domain as name from dd, (values ('NS'),('SOA'),('A'),('AAAA'),('MX'),('TXT')) t(rtype)),
l as (select rtype, name, arg_max(struct_pack(o := observed_at, t := ttl, p := positive), struct_pack(o := observed_at, s := seq)) as r
      from obs where observed_at <= timestamp '2026-12-15' group by 1, 2),
ok as (select rtype, name from l where epoch_us(timestamp '2026-12-15') - epoch_us(r.o) <
         (case when r.p then greatest(5, coalesce(r.t, 5)) else 60 end)::bigint * 1000000 and (r.p or rtype not in ('A','AAAA')))
select w.rtype, w.name from w where not exists (select 1 from ok where ok.rtype = w.rtype and ok.name = w.name)"""

# A and AAAA answers of every mail host.
HOST_ADDRESSES_SQL = f"""with {_KEYED},
h as (select distinct lower(regexp_replace(regexp_replace(case when regexp_matches(a, '^[0-9]+\\s+') then regexp_extract(a, '^[0-9]+\\s+(.*)$', 1) else a end, '^\\s+|\\s+$', '', 'g'), '\\.+$', '')) as host
      from (select regexp_replace(unnest(answers), '^\\s+|\\s+$', '', 'g') as a from obs where rtype = 'MX' and rcode = 'NOERROR')),
l as (select rtype, name, arg_max(struct_pack(a := answers, r := rcode, t := ttl), struct_pack(o := observed_at, s := seq)) as r
      from obs where rtype in ('A','AAAA') group by 1, 2)
select h.host,
  case when h.host = '' then [] else coalesce(list_transform(a.r.a, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), []) end as a_ips,
  case when h.host = '' then 'ERROR' else a.r.r end as a_rcode, case when h.host = '' then 0 else a.r.t end as a_ttl,
  case when h.host = '' then [] else coalesce(list_transform(q.r.a, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), []) end as aaaa_ips,
  case when h.host = '' then 'ERROR' else q.r.r end as aaaa_rcode, case when h.host = '' then 0 else q.r.t end as aaaa_ttl
from h left join l a on a.rtype = 'A' and a.name = h.host left join l q on q.rtype = 'AAAA' and q.name = h.host"""

# Governing SOA of each cleaned ASCII worklist domain.
NEAREST_SOA_ASCII_SQL = f"""with {_KEYED}, {_ASCII_DOMAINS},
p as (select name, arg_max(answers[1], struct_pack(o := observed_at, s := seq)) as soa from obs where rtype = 'SOA' and positive group by name),
l as (select name, arg_max(rcode, struct_pack(o := observed_at, s := seq)) as rc from obs where rtype = 'SOA' group by name),
c as (select dd.domain, i as depth, array_to_string(string_split(dd.domain, '.')[i+1:], '.') as cand
      from dd, range(0, len(string_split(dd.domain, '.'))) t(i)),
b as (select c.domain, arg_min(struct_pack(o := c.cand, d := c.depth, s := p.soa), c.depth) as x from c join p on p.name = c.cand group by c.domain)
select dd.domain, b.x.o, b.x.d, b.x.s, case when b.x is not null then 'NOERROR' else l.rc end
from dd left join b on b.domain = dd.domain left join l on l.name = dd.domain"""

_REGISTERED = """
rules as (select lower(rule) as r from suffixes),
cand as (select dd.domain, k, array_to_string(string_split(dd.domain, '.')[-k:], '.') as s, len(string_split(dd.domain, '.')) as n
         from dd, range(1, len(string_split(dd.domain, '.')) + 1) t(k)),
m as (select c.domain, c.n,
        max(case when r.r = c.s then c.k when r.r = '*.' || array_to_string(string_split(c.s, '.')[2:], '.') and c.k >= 2 then c.k end) as best,
        max(case when r.r = '!' || c.s then c.k - 1 end) as exc
      from cand c left join rules r on r.r in (c.s, '!' || c.s, '*.' || array_to_string(string_split(c.s, '.')[2:], '.')) group by 1, 2),
reg as (select domain, coalesce(exc, best) as sl, n,
          case when coalesce(exc, best) is null then string_split(domain, '.')[-1]
               when coalesce(exc, best) >= n then domain
               else array_to_string(string_split(domain, '.')[-(coalesce(exc, best) + 1):], '.') end as reg,
          case when coalesce(exc, best) is null then '' else string_split(domain, '.')[-1] end as tld from m)
"""

_TXT_IN_FORCE = """txt as (select name, arg_max(answers, struct_pack(o := observed_at, s := seq)) as a from obs where rtype = 'TXT' and positive group by name),
tn as (select name, list_transform(a, lambda x: case when regexp_matches(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '^".*"$')
           then array_to_string(regexp_extract_all(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '"([^"]*)"', 1), '') else regexp_replace(x, '^\\s+|\\s+$', '', 'g') end) as a from txt)"""

# Registrable domain and TLD of each cleaned ASCII worklist domain.
REGISTERED_DOMAINS_ASCII_SQL = f"""with {_ASCII_DOMAINS}, {_REGISTERED} select domain, reg as registered_domain, tld from reg"""

# SPF, DMARC and BIMI text of each cleaned ASCII worklist domain.
EMAIL_AUTH_ASCII_SQL = f"""with {_KEYED}, {_ASCII_DOMAINS}, {_REGISTERED}, {_TXT_IN_FORCE}
select reg.domain,
  list_filter(o.a, lambda x: contains(lower(x), 'v=spf1'))[1],
  list_filter(dm.a, lambda x: contains(lower(x), 'v=dmarc'))[1],
  list_filter(b.a, lambda x: contains(lower(x), 'v=bimi'))[1]
from reg left join tn o on o.name = reg.domain left join tn dm on dm.name = '_dmarc.' || reg.reg left join tn b on b.name = 'default._bimi.' || reg.reg"""

# www and mail hosts under each cleaned ASCII worklist domain's registrable domain.
SUBHOST_PROFILE_ASCII_SQL = f"""with {_KEYED}, {_ASCII_DOMAINS}, {_REGISTERED},
pa as (select name, arg_max(answers, struct_pack(o := observed_at, s := seq)) as a from obs where rtype = 'A' and positive group by name),
pc as (select name, arg_max(answers, struct_pack(o := observed_at, s := seq)) as a from obs where rtype = 'CNAME' and positive group by name),
pp as (select name, arg_max(answers, struct_pack(o := observed_at, s := seq)) as a from obs where rtype = 'PTR' and positive group by name),
h as (select reg.domain, p, p || '.' || reg.reg as host from reg, (values ('www'), ('mail')) t(p)),
f as (select h.*, regexp_replace(pa.a[1], '^\\s+|\\s+$', '', 'g') as first_a, lower(regexp_replace(regexp_replace(pc.a[1], '^\\s+|\\s+$', '', 'g'), '\\.+$', '')) as cname
      from h left join pa on pa.name = h.host left join pc on pc.name = h.host),
g as (select f.*, case when regexp_full_match(first_a, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{3}}')
        then split_part(first_a,'.',1)::bigint*16777216 + split_part(first_a,'.',2)::bigint*65536 + split_part(first_a,'.',3)::bigint*256 + split_part(first_a,'.',4)::bigint end as ip_int,
        lower(regexp_replace(regexp_replace(pp.a[1], '^\\s+|\\s+$', '', 'g'), '\\.+$', '')) as ptr
      from f left join pp on pp.name = split_part(first_a,'.',4) || '.' || split_part(first_a,'.',3) || '.' || split_part(first_a,'.',2) || '.' || split_part(first_a,'.',1) || '.in-addr.arpa'
        and regexp_full_match(first_a, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{3}}'))
select domain,
  max(case when p = 'www' then coalesce(first_a, '') end), max(case when p = 'www' then ip_int end), max(case when p = 'www' then coalesce(ptr, '') end), max(case when p = 'www' then coalesce(cname, '') end),
  max(case when p = 'mail' then coalesce(first_a, '') end), max(case when p = 'mail' then ip_int end), max(case when p = 'mail' then coalesce(ptr, '') end), max(case when p = 'mail' then coalesce(cname, '') end)
from g group by domain"""

_CLEAN_X = "lower(regexp_replace(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '\\.+$', ''))"

# Deltas of cleaned ASCII worklist domains whose stored state is not signature-only.
CHANGE_DELTAS_ASCII_SQL = f"""with {_KEYED}, {_ASCII_DOMAINS},
pos as (select rtype, name, arg_max(answers, struct_pack(o := observed_at, s := seq)) as a from obs where positive group by 1, 2),
st as ({CLASSIFY_STATUS_ASCII_SQL}),
cur as (
  select dd.domain,
    list_sort(list_distinct(list_transform(ns.a, lambda x: {_CLEAN_X}))) as ns,
    list_sort(list_distinct(list_transform(a.a, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')))) as a,
    list_sort(list_distinct(list_transform(mx.a, lambda x: lower(regexp_replace(regexp_extract(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '^[0-9]+\\s+(\\S+)$', 1), '\\.+$', ''))))) as mx,
    list_sort(list_distinct(list_transform(cn.a, lambda x: {_CLEAN_X}))) as cname
  from dd left join pos ns on ns.rtype = 'NS' and ns.name = dd.domain left join pos a on a.rtype = 'A' and a.name = dd.domain
  left join pos mx on mx.rtype = 'MX' and mx.name = dd.domain left join pos cn on cn.rtype = 'CNAME' and cn.name = dd.domain),
ips as (select domain, unnest(a) as ip from cur),
pt as (select ips.domain, list_sort(list_distinct(list(lower(regexp_replace(regexp_replace(p.a[1], '^\\s+|\\s+$', '', 'g'), '\\.+$', ''))))) as ptr
       from ips join pos p on p.rtype = 'PTR' and p.name = split_part(ip,'.',4) || '.' || split_part(ip,'.',3) || '.' || split_part(ip,'.',2) || '.' || split_part(ip,'.',1) || '.in-addr.arpa'
       where regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{3}}')
       group by ips.domain),
c as (select cur.domain, coalesce(cur.ns, []) ns, coalesce(cur.a, []) a, coalesce(cur.mx, []) mx, coalesce(cur.cname, []) cname,
             coalesce(pt.ptr, []) ptr, st.status <> 'dormant' as is_active from cur left join pt using (domain) join st using (domain)),
j as (select c.*, s.domain is null as is_new, coalesce(not s.is_active and c.is_active, false) as reactivated,
        case when s.domain is null then [] else list_filter([
          case when c.ns <> list_sort(list_distinct(s.ns)) then 'ns' end, case when c.a <> list_sort(list_distinct(s.a)) then 'a' end,
          case when c.mx <> list_sort(list_distinct(s.mx)) then 'mx' end, case when c.cname <> list_sort(list_distinct(s.cname)) then 'cname' end,
          case when c.ptr <> list_sort(list_distinct(s.ptr)) then 'ptr' end], lambda x: x is not null) end as changed_records, s.sig_only
      from c left join domain_state s using (domain))
select domain, is_new, is_active, reactivated, changed_records, ns, a, mx, cname, ptr from j
where coalesce(sig_only, false) = false and (is_new or reactivated or len(changed_records) > 0)"""
