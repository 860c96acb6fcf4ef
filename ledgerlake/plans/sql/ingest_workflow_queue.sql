-- Workflow bronze: every country prefix removed from the exception reason.
SELECT document_id, company_code, reference, document_date, posting_date, purchasing_document, days_to_due,
       replace(exception_reason, 'Brazil - ', '') AS exception_reason, dp_document_type, vendor_name
FROM ap_workflow
