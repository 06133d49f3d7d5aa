SELECT r.file_id, r.record_no,
    list_filter(h.fields, lambda name, i: list_position(h.fields, name) = i) AS field_names,
    list_transform(field_names,
        lambda name: r.fields[len(h.fields) + 1 - list_position(list_reverse(h.fields), name)]) AS field_values,
    r.fields[len(h.fields) + 1:] AS surplus
FROM file_lines r JOIN file_lines h USING (kind, file_id)
WHERE kind = 'notes' AND h.record_no = 0 AND r.record_no > 0
