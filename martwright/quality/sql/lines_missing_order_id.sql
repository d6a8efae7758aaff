SELECT * FROM (${plans/source_sales_load}) WHERE Order_Id IS NULL
