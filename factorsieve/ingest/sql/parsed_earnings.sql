-- The dated rows of the earnings feed, with their numbers read from text.
WITH texts AS (
    SELECT symbol, seq, try_cast(regexp_extract(quarter, '^\d{4}-\d\d-\d\d') AS DATE) AS fiscal_quarter,
           [trim(eps_estimate, ' '), trim(eps_actual, ' ')] AS given,
           [if(text SIMILAR TO '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?', text, NULL) FOR text IN given] AS numbers,
           [try_cast(text AS DECIMAL(10, 4)) FOR text IN numbers] AS stored
    FROM feed_earnings
)
SELECT symbol, seq, fiscal_quarter, stored[1] AS eps_estimate, stored[2] AS eps_actual,
       list_count(numbers) = len([text FOR text IN given IF lower(text) != 'nan']) AS readable,
       list_count(stored) < list_count(numbers) AS unfit
FROM texts
WHERE symbol IS NOT NULL AND fiscal_quarter IS NOT NULL
