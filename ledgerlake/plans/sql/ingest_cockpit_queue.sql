-- Cockpit bronze: queue rows with the transfer date as raw text.
SELECT cockpit_id, company_code, reference, vendor, queue_status, date_transferred
FROM ap_cockpit
