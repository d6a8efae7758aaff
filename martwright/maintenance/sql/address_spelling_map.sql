WITH spellings AS (
    SELECT State, County, City, Place_Name, Zip, count(*) AS line_count
    FROM (${plans/source_sales_load})
    WHERE list_count([State, County, City, Place_Name, Zip]) = 5
    GROUP BY ALL
)
SELECT *, first(State) OVER place AS preferred_state, first(County) OVER place AS preferred_county,
    first(City) OVER place AS preferred_city, first(Place_Name) OVER place AS preferred_place_name,
    first(Zip) OVER place AS preferred_zip
FROM spellings
WINDOW place AS (
    PARTITION BY [
        lower(nfc_normalize(trim(part, ' ' || chr(160))))
        FOR part IN [State, County, City, Place_Name, Zip]
    ]
    ORDER BY line_count DESC, State, County, City, Place_Name, Zip
)
