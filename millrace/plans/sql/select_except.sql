SELECT ticket_id AS mx_ticket_id, machine_code AS mx_machine_code, visit_no AS mx_visit_no,
       opened_at AS mx_opened_at, closed_at AS mx_closed_at, kind AS mx_kind,
       parts_cost AS mx_parts_cost, labor_cost AS mx_labor_cost, quoted_cost AS mx_quoted_cost
FROM maintenance_log
