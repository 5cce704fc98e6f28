-- Frequency of each funder program, ranked most frequent first.
SELECT program_of_funder, n,
       CAST(row_number() OVER (ORDER BY n DESC, program_of_funder ASC) AS INTEGER) AS rank
FROM (SELECT program_of_funder, count(*) AS n FROM awards
      WHERE program_of_funder IS NOT NULL GROUP BY program_of_funder)
