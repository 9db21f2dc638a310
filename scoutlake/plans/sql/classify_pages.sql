SELECT request_id, run_id, team_id, page, page_class, records, paging_total FROM {{classed_answers}}
