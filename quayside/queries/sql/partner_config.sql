WITH templates AS (
    SELECT format_id, string_agg(replace(header_name, ' ', ''), '|' ORDER BY header_order, id) AS headers,
        count(*)::INT AS n_headers
    FROM format_details GROUP BY 1
)
SELECT folder, p.id AS partner_id, name AS partner_name, code, use_our_shipping_account, f.format_id, format_name,
    headers,
    n_headers, replace(d.header_name, ' ', '') AS po_header
FROM partners p JOIN partner_formats f ON f.partner_id = p.id JOIN templates USING (format_id)
LEFT JOIN format_details d ON d.id = po_header_format_detail_id
WHERE folder IS NOT NULL AND po_header_format_detail_id IS NOT NULL AND format_type = 'order'
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY name DESC, f.format_id DESC, p.id DESC) = 1
