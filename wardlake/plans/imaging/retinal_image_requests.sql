-- The cases are the wording that the imaging service is prompted with.
SELECT patient_id, encounter_id, condition_text,
       CASE condition_text
           WHEN 'Background diabetic retinopathy'
               THEN 'Retinal photograph, mild NPDR, few microaneurysms, hard exudates'
           WHEN 'Moderate non-proliferative diabetic retinopathy'
               THEN 'OCT B-scan, moderate NPDR, intraretinal fluid, cotton wool spots'
           WHEN 'Severe non-proliferative diabetic retinopathy'
               THEN 'Retinal photograph, severe NPDR, venous beading, IRMA'
           WHEN 'Proliferative diabetic retinopathy with new vessels'
               THEN 'CFP, proliferative DR, neovascularization of the disc'
           ELSE 'Retinal fundus photograph'
       END AS prompt
FROM conditions JOIN patients USING (patient_id) WHERE contains(condition_text, 'diabetic retinopathy')
