-- from: top_symbols, valid_trades
SELECT i.industry,
       '[' || coalesce(string_agg('ShareVolume(symbol=' || t.symbol || ', industry=' || t.industry
                                  || ', shares=' || CAST(t.shares AS VARCHAR) || ')', ', '
                                  ORDER BY t.rank), '') || ']' AS text
FROM (SELECT DISTINCT industry FROM valid_trades
      WHERE symbol IS NOT NULL AND industry IS NOT NULL) i
LEFT JOIN top_symbols t ON t.industry = i.industry
GROUP BY i.industry
