SELECT line_id, pounds_sold FROM line_pounds
