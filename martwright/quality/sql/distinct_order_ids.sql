SELECT DISTINCT Order_Id FROM (${plans/source_sales_load})
