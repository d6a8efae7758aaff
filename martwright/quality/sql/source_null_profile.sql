SELECT count(*) - count(COLUMNS(*)) FROM (${plans/source_sales_load})
