-- Base file name and base64 content of each template.
SELECT template_id, regexp_extract(filename, '[^/]*$') AS filename, to_base64(content) AS content_base64 FROM letter_templates
