SELECT row_id, nullif(location, '') AS location, nullif(period, '') AS period,
       nullif(value, '') AS value, nullif(footnote, '') AS footnote
FROM physician_source
