-- Every transaction an import of all matching files creates, with the import clock.
SELECT source_file, line_no, AccountID, TIMESTAMP '2025-09-01 00:00:00' AS ImportDate, "Date",
       "Type", "Action", "Symbol", "InstrumentType", "Description", "Value", "Quantity",
       "AveragePrice", "Commissions", "Fees", "Multiplier", "UnderlyingSymbol", "ExpirationDate",
       "StrikePrice", "CallPut"
FROM imported
