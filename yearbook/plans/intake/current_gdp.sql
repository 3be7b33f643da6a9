SELECT country, ids.year, row_id, fetched_at, {{number(ny_gdp_pcap_pp_kd)}} AS gdp_per_capita
FROM {{current_row_ids}} AS ids JOIN gdp_source USING (row_id)
WHERE source = 'gdp_source'
