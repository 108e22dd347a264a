-- from: valid_purchases
-- Java's per-character ignore-case equality: the only non-ASCII characters
-- equal to ASCII letters are dotted capital I and dotless i (i), the Kelvin
-- sign (k) and the long s (s).
SELECT CASE WHEN folded = 'coffee' THEN 'coffee' ELSE 'electronics' END AS branch, *
FROM (
    SELECT *, lower(replace(replace(replace(replace(department, 'İ', 'i'), 'ı', 'i'), 'K', 'k'),
                            'ſ', 's')) AS folded
    FROM valid_purchases
) f
WHERE folded IN ('coffee', 'electronics')
