WITH lines AS (${plans/source_sales_load}),
wanted (wanted_in, member) AS (
    SELECT 'stored_orders', json_array(Order_Id, Ref_Num, Order_Date, Status, Year, Month)
    FROM lines
    UNION ALL
    SELECT 'stored_items', json_array(Item_Id, Item_Name, Category)
    FROM lines
    UNION ALL
    SELECT 'stored_customers', json_array(Cust_Id, User_Name, Gender)
    FROM lines
    UNION ALL
    SELECT 'stored_address', json_array(State, County, City, Place_Name, Zip)
    FROM lines
    UNION ALL
    SELECT 'stored_region', json_array(Region)
    FROM lines
),
held (held_in, held_member) AS (
    SELECT 'stored_orders', json_array(order_id, ref_num, order_date, status, year, month)
    FROM stored_orders
    UNION
    SELECT 'stored_items', json_array(item_id, item_name, category)
    FROM stored_items
    UNION
    SELECT 'stored_customers', json_array(cust_id, user_name, gender)
    FROM stored_customers
    UNION
    SELECT 'stored_address', json_array(state, county, city, place_name, zip)
    FROM stored_address
    UNION
    SELECT 'stored_region', json_array(region)
    FROM stored_region
),
tested AS (
    SELECT *, held_member IS NOT NULL AS found, json_contains(member, 'null') AS has_null
    FROM wanted LEFT JOIN held ON wanted_in = held_in AND member = held_member
)
SELECT dimension, count(*) FILTER (found AND NOT has_null) AS matched_lines,
    count(*) FILTER (found AND has_null) AS null_matched_lines,
    count(*) FILTER (NOT found) AS unmatched_lines,
    count(DISTINCT member) FILTER (NOT found) AS new_members
FROM unnest(
    ['stored_orders', 'stored_items', 'stored_customers', 'stored_address', 'stored_region']
) dimensions (dimension)
LEFT JOIN tested ON wanted_in = dimension
GROUP BY dimension
