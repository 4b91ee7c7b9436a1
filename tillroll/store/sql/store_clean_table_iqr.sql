SELECT *, ${name_columns}, ${calendar_columns}
FROM (${store_delete_iqr_outliers})
