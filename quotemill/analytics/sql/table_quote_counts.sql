SELECT author, count(*) AS n FROM quote_records WHERE author IS NOT NULL GROUP BY author
