SELECT (4 - bit_count(grouping(region, state, county, city)))::INTEGER AS depth,
    region AS Region, state AS State, county AS County, city AS City, count(*) AS line_count,
    count(DISTINCT user_id) AS buyer_count, coalesce(sum(total), 0)::DECIMAL(28, 2) AS revenue
FROM stored_fact JOIN stored_address USING (add_id) JOIN stored_region USING (region_id)
GROUP BY ROLLUP (region, state, county, city)
HAVING count(*) > 0
