"""Reference SQL (DuckDB dialect) for the network jobs, over the input tables as views."""

# Riskiest containing range per address in A answers.
IP_NETWORK_RISK_SQL = """
with ips as (
  select distinct trim(a) as ip from (select unnest(answers) as a from observations where upper(trim(rtype)) = 'A')
  where regexp_full_match(trim(a), '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
), ipi as (
  select ip, cast(split_part(ip,'.',1) as bigint)*16777216 + cast(split_part(ip,'.',2) as bigint)*65536
           + cast(split_part(ip,'.',3) as bigint)*256 + cast(split_part(ip,'.',4) as bigint) as ip_int from ips
), cand as (
  select i.ip, r.asn, r.prefix, s.core_risk, p.infra_score as prefix_infra,
         row_number() over (partition by i.ip order by coalesce(p.infra_score,0) desc, coalesce(s.core_risk,0) desc,
                            r.end_int - r.start_int, r.asn, r.prefix) as rn
  from ipi i join addr_ranges r on i.ip_int between r.start_int and r.end_int
  left join prefix_scores p on p.prefix = r.prefix left join asn_scores s on s.asn = r.asn
)
select i.ip, c.asn, c.prefix, c.core_risk, c.prefix_infra,
       greatest(coalesce(c.prefix_infra,0), coalesce(c.core_risk,0)) as infra_score
from ipi i left join (select * from cand where rn = 1) c on c.ip = i.ip
"""
