-- The accounting feeds, with the feed's name and its numbers in the form in which they compare.
SELECT * REPLACE (
    upper(rtrim(feed_name, ' ')) AS feed_name,
    upper(rtrim(well_number, ' ')) AS well_number,
    upper(rtrim(owner_number, ' ')) AS owner_number
)
FROM acctg_feed
