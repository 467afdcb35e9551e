SELECT DISTINCT list_name, unnest(string_split(lower(terms), ',')) AS term FROM term_lists
