WITH {{ plans/modules/module_states }}
SELECT * FROM dangling
