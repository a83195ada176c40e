-- The expanded rows that the geography page shows, once in each of their two scopes.
SELECT *, unnest(['All', platform]) AS scope
FROM product_expanded
WHERE state <> '' AND NOT (platform = 'Temu' AND state = 'MA')
