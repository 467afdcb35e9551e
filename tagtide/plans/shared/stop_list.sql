-- uses: listed_terms
SELECT term FROM listed_terms WHERE list_name = 'stop'
