-- Records of matching export files: CSV fields, account, typed fields and the first broken rule.
-- DuckDB dialect; reads the views export_lines and export_files.
matching AS (
  SELECT file_path, received_at FROM export_files
  WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'), '^.*_transactions.*\.csv$')
),
raw_records AS (
  SELECT l.file_path AS source_file, l.line_no, l.line, m.received_at,
         CASE WHEN strpos(l.line, '"') = 0 THEN string_split(l.line, ',')
              ELSE regexp_extract_all(',' || l.line, ',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)', 1)
         END AS raw
  FROM export_lines l JOIN matching m USING (file_path)
  WHERE l.line_no > 1
),
parsed AS (
  SELECT source_file, line_no, line, received_at, len(raw) AS n_fields,
         list_transform(raw, lambda x: CASE
           WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN
             nullif(replace(substr(x, 2, length(x) - 2), '""', '"'), '\N')
           WHEN x = 'NULL' OR x = '\N' THEN NULL
           ELSE x END) AS v
  FROM raw_records
),
fields AS (
  SELECT source_file, line_no, line, received_at, n_fields,
         regexp_extract(regexp_extract(source_file, '[^/]*$'), '([^_]*)_[^_]*_[^_]*$', 1) AS acct3,
         v[1] AS f_date, v[2] AS f_type, v[3] AS f_action, v[4] AS f_symbol, v[5] AS f_itype,
         v[6] AS f_desc, v[7] AS f_value, v[8] AS f_qty, v[9] AS f_avg, v[10] AS f_comm,
         v[11] AS f_fees, v[12] AS f_mult, v[13] AS f_under, v[14] AS f_exp, v[15] AS f_strike,
         v[16] AS f_cp
  FROM parsed
),
typed AS (
  SELECT *,
    CASE WHEN acct3 = '' THEN split_part(regexp_extract(source_file, '[^/]*$'), '_', 1)
         ELSE acct3 END AS AccountID,
    CASE WHEN regexp_matches(f_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(substr(f_date, 1, 19), 'T', ' ') AS TIMESTAMP) END AS t_date,
    CASE WHEN f_value IS NULL THEN NULL ELSE TRY_CAST(coalesce(nullif(regexp_extract(replace(f_value, ',', ''), '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), ''), '0') AS DECIMAL(38,2)) END AS t_value,
    CASE WHEN f_qty IS NULL THEN NULL ELSE TRY_CAST(coalesce(nullif(regexp_extract(replace(f_qty, ',', ''), '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), ''), '0') AS DECIMAL(38,2)) END AS t_qty2,
    CASE WHEN f_avg IS NULL THEN NULL ELSE TRY_CAST(coalesce(nullif(regexp_extract(replace(f_avg, ',', ''), '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), ''), '0') AS DECIMAL(38,2)) END AS t_avg,
    CASE WHEN f_comm IS NULL THEN NULL ELSE TRY_CAST(coalesce(nullif(regexp_extract(replace(f_comm, ',', ''), '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), ''), '0') AS DECIMAL(38,2)) END AS t_comm,
    CASE WHEN f_fees IS NULL THEN NULL ELSE TRY_CAST(coalesce(nullif(regexp_extract(replace(f_fees, ',', ''), '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), ''), '0') AS DECIMAL(38,2)) END AS t_fees,
    CASE WHEN f_mult IS NULL THEN NULL ELSE TRY_CAST(coalesce(nullif(regexp_extract(replace(f_mult, ',', ''), '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), ''), '0') AS DECIMAL(38,2)) END AS t_mult,
    CASE WHEN f_strike IS NULL THEN NULL ELSE TRY_CAST(coalesce(nullif(regexp_extract(replace(f_strike, ',', ''), '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), ''), '0') AS DECIMAL(38,2)) END AS t_strike,
    CASE WHEN regexp_matches(f_exp, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$') THEN
      TRY_CAST(printf('%04d-%02d-%02d',
        CASE WHEN length(regexp_extract(f_exp, '/([0-9]+)$', 1)) = 4
             THEN CAST(regexp_extract(f_exp, '/([0-9]+)$', 1) AS INTEGER)
             WHEN CAST(regexp_extract(f_exp, '/([0-9]+)$', 1) AS INTEGER) < 70
             THEN 2000 + CAST(regexp_extract(f_exp, '/([0-9]+)$', 1) AS INTEGER)
             ELSE 1900 + CAST(regexp_extract(f_exp, '/([0-9]+)$', 1) AS INTEGER) END,
        CAST(regexp_extract(f_exp, '^([0-9]+)/', 1) AS INTEGER),
        CAST(regexp_extract(f_exp, '^[0-9]+/([0-9]+)/', 1) AS INTEGER)) AS DATE)
    END AS t_exp
  FROM fields
),
validated AS (
  SELECT *, CASE
    WHEN n_fields <> 16 THEN 'field_count'
    WHEN coalesce(length(f_date) > 24, false) OR coalesce(length(f_type) > 16, false)
      OR coalesce(length(f_action) > 16, false) OR coalesce(length(f_symbol) > 32, false)
      OR coalesce(length(f_itype) > 16, false) OR coalesce(length(f_desc) > 64, false)
      OR coalesce(length(f_value) > 38, false) OR coalesce(length(f_qty) > 38, false)
      OR coalesce(length(f_avg) > 38, false) OR coalesce(length(f_comm) > 38, false)
      OR coalesce(length(f_fees) > 38, false) OR coalesce(length(f_mult) > 38, false)
      OR coalesce(length(f_under) > 8, false) OR coalesce(length(f_exp) > 10, false)
      OR coalesce(length(f_strike) > 38, false) OR coalesce(length(f_cp) > 4, false)
      THEN 'too_long'
    WHEN f_date IS NULL OR f_type IS NULL OR f_desc IS NULL THEN 'required_null'
    WHEN t_date IS NULL THEN 'bad_date'
    WHEN (f_value IS NOT NULL AND t_value IS NULL) OR (f_qty IS NOT NULL AND t_qty2 IS NULL)
      OR (f_avg IS NOT NULL AND t_avg IS NULL) OR (f_comm IS NOT NULL AND t_comm IS NULL)
      OR (f_fees IS NOT NULL AND t_fees IS NULL) OR (f_mult IS NOT NULL AND t_mult IS NULL)
      OR (f_strike IS NOT NULL AND t_strike IS NULL) THEN 'overflow'
    END AS reason
  FROM typed
),
txn_rows AS (
  SELECT source_file, line_no, received_at, AccountID, t_date AS "Date", f_type AS "Type",
         f_action AS "Action", split_part(f_symbol, ' ', 1) AS "Symbol",
         f_itype AS "InstrumentType", f_desc AS "Description", t_value AS "Value",
         CAST(t_qty2 AS DECIMAL(38,0)) AS "Quantity", t_avg AS "AveragePrice",
         t_comm AS "Commissions", t_fees AS "Fees", t_mult AS "Multiplier",
         f_under AS "UnderlyingSymbol", t_exp AS "ExpirationDate", t_strike AS "StrikePrice",
         f_cp AS "CallPut"
  FROM validated WHERE reason IS NULL
),
owned AS (
  SELECT *, first_value(source_file) OVER (
      PARTITION BY AccountID, "Date", "Type", "Action", "Symbol", "InstrumentType",
                   "Description", "Value", "Quantity", "AveragePrice", "Commissions", "Fees",
                   "Multiplier", "UnderlyingSymbol", "ExpirationDate", "StrikePrice", "CallPut"
      ORDER BY received_at, source_file) AS owner
  FROM txn_rows
),
imported AS (
  SELECT * EXCLUDE (owner), row_number() OVER (
      PARTITION BY AccountID, "Date", "Type", "Action", "Symbol", "InstrumentType",
                   "Description", "Value", "Quantity", "AveragePrice", "Commissions", "Fees",
                   "Multiplier", "UnderlyingSymbol", "ExpirationDate", "StrikePrice", "CallPut",
                   source_file
      ORDER BY line_no) AS occurrence
  FROM owned WHERE source_file = owner
)
