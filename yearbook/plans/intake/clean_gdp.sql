SELECT row_id, entity, code, year, {{number(ny_gdp_pcap_pp_kd)}} AS gdp_per_capita
FROM gdp_source
WHERE year IS NOT NULL AND gdp_per_capita IS NOT NULL
