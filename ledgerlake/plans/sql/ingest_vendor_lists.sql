-- Both vendor lists with exact flags; repeated vendors stay.
SELECT vendor, list_name, flag
FROM ap_vendor_lists
WHERE list_name IN ('critical_services', 'carriers')
