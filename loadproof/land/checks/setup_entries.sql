-- The lookup lists, with the list's name in the form in which it compares.
SELECT * REPLACE (upper(rtrim(list_name, ' ')) AS list_name) FROM setup_list
